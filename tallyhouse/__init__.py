"""Election data on Spark: registration, vote intake, live tallies, audits and results."""

__version__ = "0.1.0"
