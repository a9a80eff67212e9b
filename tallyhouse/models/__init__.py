"""Statistical models of the electorate, fitted and scored on Spark."""
