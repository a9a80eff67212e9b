"""Generate a small synthetic election dataset consisting mostly of edge cases.

Values are sampled from short lists, so most combinations of nulls, ties and duplicates occur.
The data is skewed: one voter accounts for a third of all ballots and messages. The malformed
payloads are intentional.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tallyhouse.schemas import CANDIDATE_TALLY_TOPIC, GENDER_TALLY_TOPIC
from tests.rows import (
    time_after_open,
    make_message,
    make_person,
    make_response,
    write_recording,
)

_FITS, _TOO_LONG = "𝔵" * 255, "𝔵" * 256
_VOTER_IDS = [f"v{n:02d}" for n in range(90)] + [
    "",
    " v01",
    "V01",
    "ｖ",
    "𝔳",
    "null",
    _FITS,
]
_UNREGISTERED_VOTER_IDS = [f"s{n}" for n in range(15)] + [None, None, None, _TOO_LONG]
_CANDIDATES = [
    (
        "c1",
        "Ines Orr",
        50,
        "female",
        "Harbour",
        "https://img.example.test/" + "p" * 300,
    ),
    ("c2", "Ines Orr", 61, "male", "Meadow", None),
    ("c3", 'Jo "Ñ" Pike', None, None, "Harbour", ""),
    ("c4", None, 44, "female", None, None),
    ("", "", 35, "", "", None),
    ("unloved", "Una Voss", 70, "female", None, None),
]
_CHOICES = ["c1", "c1", "c2", "c2", "c3", "c4", "", "C1", "unlisted", None, _TOO_LONG]
_NAMES = [
    "Ana Lind",
    "Anna Lind",
    "ana  lind",
    "Ana Lnid",
    "Åna Lind",
    "李 明",
    "",
    " ",
    None,
]
_AGES = [17, 18, 29, 29, 29, 30, 44, 45, 64, 65, -1, 999, None]
_GENDERS = ["female", "female", "male", "male", " Female ", "MALE", "\tmale", "", None]
_ADDRESSES = [
    *["1 Elm Row, Arn, North, Vell"] * 5,
    "2 Elm Row, Flat 3, Arn, North, Vell",
    "3 Oak Way, Bree, North, Vell",
    "4 Ash Lane, Arn, North, Ostmark",
    "5 Fir End, Çay, a/b=c%20, ../Ö*",
    "6 Yew Close, , , ",
    "7 Low Road,Arn,North,Vell",
    "Arn, North, Vell",
    "",
    None,
]
_WEIGHTS = [1] * 6 + [0, 2, 3, -1, -4, None]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"null",
    b"7",
    b'"text"',
    b'[{"voter_id": "v01"}]',
    b'{"voter_id": "v01", "vote": 1',
    b'{"voter_id": "v01"} trailing',
    b'{"voter_id": "v01"},{"voter_id": "v02"}',
    b'{"voter_id": "v01"},null]',
    b'{"voter_id": "v01"},{}]',
    b'{"voter_id": "v01", "extra": [1',
    b"{'voter_id': 'v01'}",
    b'{"voter_id": "\xff\xfe"}',
]
_INVALID_INTEGERS = ["1", 1.5, True, 2**70, [1], {"n": 1}, ""]
_INVALID_TIMESTAMPS = [
    "",
    "soon",
    "2024-02-30 10:00:00",
    "2024-03-08",
    "2024-03-08T10:00:00",
    1709856000,
]

# Boundary timestamps around midnight, a handover, a cutoff and New York's daylight saving gap.
_TIMESTAMPS = [
    time_after_open(hours=9),
    time_after_open(hours=24),
    time_after_open(hours=36),
    time_after_open(hours=48),
    time_after_open(hours=50, minutes=30),
]


class _EdgeCaseElection:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice
        self._roll = {voter_id: self._details() for voter_id in _VOTER_IDS}

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _voter_id(self) -> str | None:
        return (
            "v00"
            if self._chance(1 / 3)
            else self._pick(_VOTER_IDS[30:] + _UNREGISTERED_VOTER_IDS)
        )

    def _time(self) -> datetime:
        jitter_seconds = self._pick(
            [-3600, -301, -300, -61, -60, -1, 0, 0, 0, 1, 59, 300, 3600]
        )
        return self._pick(_TIMESTAMPS) + timedelta(seconds=jitter_seconds)

    def _details(self) -> dict:
        email_num = self._random.randrange(70)
        phone_suffix = self._random.randrange(70)
        return {
            "voter_name": self._pick(_NAMES),
            "voter_age": self._pick(_AGES),
            "voter_gender": self._pick(_GENDERS),
            "email": self._pick(
                [
                    f"a{email_num}@example.test",
                    f" A{email_num}@example.test",
                    "n/a",
                    None,
                ]
            ),
            "phone": self._pick(
                [
                    f"555-01{phone_suffix:02d}",
                    f"(555) 01{phone_suffix:02d}",
                    "000-0000",
                    None,
                ]
            ),
            "address": self._pick(_ADDRESSES),
        }

    def _choice(self) -> dict:
        voting_time = (
            self._pick([None, datetime(1970, 1, 1)])
            if self._chance(0.1)
            else self._time()
        )
        return {
            "candidate_id": self._pick(_CHOICES),
            "voting_time": voting_time,
            "vote": self._pick(_WEIGHTS),
        }

    def _voter(self) -> dict:
        voter_id = self._voter_id()
        use_registered = voter_id in self._roll and self._chance(0.7)
        return {
            "voter_id": voter_id,
            **(self._roll[voter_id] if use_registered else self._details()),
        }

    def _event(self) -> dict:
        choice = self._choice()
        voting_time = choice["voting_time"] and str(choice["voting_time"])
        return {
            **self._voter(),
            **choice,
            "candidate_name": self._pick(["Ines Orr", "Ines Orr", "ines orr", None]),
            "candidate_age": 50,
            "candidate_gender": self._pick(["female", None]),
            "party": self._pick(["Harbour", "Harbour", "Meadow", "", None]),
            "voting_time": (
                self._pick(_INVALID_TIMESTAMPS) if self._chance(0.08) else voting_time
            ),
        }

    def _total(self, *extra_keys: str) -> dict:
        group = {
            name: self._pick(["a", "b", None])
            for name in ("candidate_id", "party", *extra_keys)
        }
        total = {**group, "votes": self._pick([0, 3, 3, 8, -2, 2**40, None])}
        return {name: value for name, value in total.items() if value is not None}

    def _spoil(self, payload: dict) -> bytes | None:
        if self._chance(0.1):
            return self._pick([*MALFORMED_PAYLOADS, b"{}"])
        corrupted = (
            {"extra": {"vote": 9, "voter_id": "nested"}} if self._chance(0.1) else {}
        )
        for name, value in self._random.sample(list(payload.items()), len(payload)):
            if self._chance(0.04):
                invalid_values = (
                    _INVALID_INTEGERS
                    if isinstance(value, int)
                    else [5550100, False, _TOO_LONG]
                )
                corrupted[name] = self._pick(invalid_values)
            elif not self._chance(0.04):
                corrupted[name.upper() if self._chance(0.01) else name] = value
        text = json.dumps(
            corrupted, ensure_ascii=self._chance(0.5), indent=self._pick([None, 1])
        )
        return text.encode()

    def _topic(
        self, payloads: list[dict], read_again: bool, **extra_columns: str
    ) -> list[dict]:
        delays = (timedelta(milliseconds=self._pick([0, 0, 1, 999])) for _ in payloads)
        timestamps = sorted(self._time() + delay for delay in delays)
        offsets = {0: 0, 1: 65_500, 7: 2**40}
        messages = []
        for timestamp, payload in zip(timestamps, payloads):
            partition = self._pick([0, 1, 1, 7])
            offsets[partition] += self._pick([1] * 9 + [2, 70_000])
            key = self._pick([payload.get("voter_id")] * 8 + [None, "v31"])
            message = (
                make_message(
                    offsets[partition], self._spoil(payload), key, partition, timestamp
                )
                | extra_columns
            )
            messages += [message] * (2 if read_again and self._chance(0.1) else 1)
        return self._random.sample(messages, len(messages))

    def _person(self) -> dict | None:
        profile = make_person(
            self._voter_id(), self._pick([*_NAMES, _FITS]), email=self._pick(_NAMES)
        )
        profile["location"][self._pick(["street", "city", "state"])] = None
        profile[self._pick(["login", "name", "dob", "location", *["phone"] * 8])] = None
        return None if self._chance(0.05) else profile

    def _response(self, seq: int, **extra_fields: int) -> dict:
        people = (self._person() for _ in range(self._pick([0, 1, 1, 1, 1, 1, 2])))
        status = self._pick([200, 200, 200, 200, 429, 503, None])
        response = make_response(seq, *people, status=status, **extra_fields)
        return response | {"results": None} if self._chance(0.05) else response

    def _line(self, seq: int) -> str:
        if self._chance(0.15):
            return self._pick(
                ["", "  ", "<html>busy</html>", '{"seq": 1', "[]", "{}", "{} {}"]
            )
        response = self._response(seq)
        first_result = response["results"] and response["results"][0]
        if first_result and self._chance(0.3):
            first_result[self._pick(["dob", "name", "location"])] = self._pick(
                [{"age": "40"}, "text", 7]
            )
        if first_result and self._chance(0.1):
            response["results"].append("not a person")
        if self._chance(0.1):
            response[self._pick(["seq", "status_code", "results"])] = self._pick(
                ["200", {"a": 1}]
            )
        return json.dumps(response, ensure_ascii=self._chance(0.5))

    def tables(self) -> dict[str, list]:
        voted_ids = self._random.sample(_VOTER_IDS[1:], 70) + ["s0", "s1"]
        burst_vote = {
            "voter_id": None,
            "candidate_id": "c2",
            "voting_time": time_after_open(hours=30),
            "vote": 1,
        }
        candidate_tallies = [self._total() for _ in range(80)]
        gender_tallies = [self._total("voter_gender") for _ in range(80)]
        file_names = ["a.jsonl", "b c+%2F.jsonl", "_ü=1", "007"]
        return {
            "candidates": _CANDIDATES,
            "voters": [
                {"voter_id": voter_id, **details}
                for voter_id, details in self._roll.items()
            ],
            "votes": [
                {"voter_id": voter_id, **self._choice()} for voter_id in voted_ids
            ]
            + [burst_vote] * 6,
            "ballots": [
                {"seq": n * 900 - 5000, "voter_id": self._voter_id(), **self._choice()}
                for n in range(240)
            ],
            "candidate_responses": [
                self._response(n, attempt=n // 4, slot=n % 4) for n in range(32)
            ],
            "voter_responses": [self._response(n * 9000) for n in range(200)],
            "profile_lines": [
                {
                    "line_id": n,
                    "file_name": self._pick(file_names),
                    "line_text": self._line(n),
                }
                for n in range(200)
            ],
            "voter_messages": self._topic(
                [self._voter() for _ in range(200)], read_again=True
            ),
            "vote_messages": self._topic(
                [self._event() for _ in range(500)], read_again=False
            ),
            "tally_messages": [
                *self._topic(
                    candidate_tallies, read_again=True, topic=CANDIDATE_TALLY_TOPIC
                ),
                *self._topic(gender_tallies, read_again=True, topic=GENDER_TALLY_TOPIC),
            ],
        }


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate the election rows for ``seed``, keyed by table name."""
    return _EdgeCaseElection(seed).tables()


def write_edge_case_election(output_dir: Path, seed: int = 1) -> str:
    """Generate the election tables for ``seed`` and write them as a recording."""
    return write_recording(output_dir, **generate_edge_case_tables(seed))
