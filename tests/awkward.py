"""Small edge-case test tables. All values, including the corrupted ones, are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from curbline.schema import EXPORT_HEADER

_LONG_TEXT = "NOTE " * 30
_PLATES = [
    None,
    "",
    " ",
    "A",
    "B",
    "FLEET1",
    "FLEE\u04221",
    "fleet1",
    "FLEET1 ",
    "🚗1",
    "🚙1",
]
_PLATES += [f"AB{i:02d}" for i in (1, 2, 12, 13, 23, 24, 77, 89)] + [
    f"{_LONG_TEXT}1",
    f"{_LONG_TEXT}2",
]
_STATES = [
    None,
    "",
    "99",
    "99",
    "zq",
    "ZQ ",
    "ZQ",
    "ZQ",
    "ZQ",
    "QW",
    "QW",
    "ÅÄ",
    "𝐙𝐐",
    "ｚｑ",
]
_BODY_TYPES = [
    None,
    "",
    "WAGN",
    "WAGN",
    "WAGN ",
    "BOXT",
    "4DSD",
    "é",
    "e\u0301",
    "long",
]
_COMMON_MAKES = ["GADIZ"] * 4 + [
    "GADIX",
    "GADIX",
    " gadiz ",
    "FÖPAZ",
    "FÖPAZ",
    _LONG_TEXT + "X",
    None,
]
_RARE_MAKES = ["", " ", "G", "GADI", "GADIZZ", "GADIY", "ADIZ", "GDAIZ", "FOPAZ"]
_RARE_MAKES += ["föpaz", "GADIZ\t", "GAD\0IZ"]
_RARE_MAKES += [
    'GADIZ, 20" BED',
    "GADIZ\\",
    _LONG_TEXT + "Y",
    _LONG_TEXT + "XY",
    "GA🚗IZ",
    "GADIZ\xa0",
]
_EDGE_CASE_TIMES = [
    None,
    "",
    "0915",
    "0975A",
    "8715P",
    "0.30A",
    "1330A",
    "0742p",
    " 0742P",
    "0742P ",
]
_EDGE_CASE_TIMES += ["0742P\n", "0742P\r", "０７42P", "2400P", "+742P", "0742PM"]
_EDGE_CASE_TIMES += ["1200P", "1230A", "0030P", "1330P"]
_EDGE_CASE_DATES = [
    None,
    date(1971, 1, 4),
    date(2067, 12, 14),
    date(2016, 12, 31),
    date(2017, 1, 1),
]
_EDGE_CASE_DATES += [
    date(2017, 12, 31),
    date(2018, 1, 1),
    date(2016, 7, 1),
    date(2018, 6, 30),
]
_EDGE_CASE_DATES += [
    date(1, 1, 1),
    date(1582, 10, 10),
    date(9999, 12, 31),
    date(2017, 6, 30),
]
_CODES = [None, 0, -4, 2**62, 7, 14, 21, 21, 21, 36, 36, 38, 46, 99]
_PRECINCTS = [None, 0, 0, -1, 2**40, 1, 1, 2, 2, 3, 3, 4, 5, 5, 7, 9, 9]

_EDGE_CASE_NUMBERS = [
    "",
    "-5",
    "007",
    "+5",
    " 5",
    "5 ",
    "5.0",
    "1e3",
    "-",
    "٣",
    "9" * 18,
    "9" * 19,
]
_EDGE_CASE_NUMBERS += [
    "2147483647",
    "2147483648",
    "-2147483648",
    "9223372036854775807",
    "0" * 25 + "1",
]
_EDGE_CASE_DATE_STRINGS = [
    "",
    "2017-02-29",
    "2016-02-29",
    "02/30/2017",
    "2017-1-5",
    "1/5/2017",
    "20170105",
]
_EDGE_CASE_DATE_STRINGS += [
    "2017-01-05 ",
    "2017-01-05T00",
    "13/01/2017",
    "0000-01-01",
    "0001-01-01",
]


def tables(seed):
    rng = random.Random(seed)
    tickets = [_generate_ticket(rng) for _ in range(900)]
    tickets += rng.choices(tickets, k=60) + [tickets[0]] * 40
    fines = [
        (0, 10, 5),
        (7, None, 20),
        (14, 35.01, 35),
        (21, 65, 45),
        (36, 50, 50),
        (46, 0, 0),
    ]
    fines += [(55, 99999999.99, 99999999.99), (99, 115, None), (-4, -20, 10)]
    return {
        "tickets": tickets,
        "ticket_lines": _generate_lines(rng),
        "ticket_feed": _generate_feed(rng, tickets),
        "fines": [
            {
                "violation_code": code,
                "fine_dense": _to_decimal(dense),
                "fine_other": _to_decimal(other),
            }
            for code, dense, other in fines
        ],
        "precincts": [
            {
                "precinct": precinct,
                "district": rng.choice([None, "North", "South"]),
                "high_density": rng.choice([None, True, False]),
            }
            for precinct in (0, 1, 2, 3, 4, 5, 6, 8, 9)
        ],
        "precinct_borders": [
            {"precinct": a, "neighbor": b}
            for a, b in [
                (1, 2),
                (2, 1),
                (1, 2),
                (3, 2),
                (3, 3),
                (3, 4),
                (4, 5),
                (9, 7),
                (0, 9),
            ]
        ],
    }


def _to_decimal(value):
    return None if value is None else Decimal(str(value))


def _generate_ticket(rng):
    # Daylight saving time started on 12 March 2017 in much of North America.
    peak_date = date(2017, 3, rng.choice([11, 12]))
    random_date = date(2016, 9, 1) + timedelta(rng.randrange(600))
    hour = rng.choice([1, 2, 3, 7, 11, 12])
    minute = rng.choice([0, 1, 30, 59])
    time = f"{hour:02d}{minute:02d}{rng.choice('AP')}"
    return {
        "summons_number": rng.choice(
            [None, 500, *(rng.randrange(900) for _ in range(12))]
        ),
        "plate_id": "FLEET1" if rng.random() < 0.3 else rng.choice(_PLATES),
        "registration_state": rng.choice(_STATES),
        "issue_date": rng.choice(
            [
                peak_date,
                peak_date,
                random_date,
                random_date,
                rng.choice(_EDGE_CASE_DATES),
            ]
        ),
        "violation_code": rng.choice(_CODES),
        "vehicle_body_type": rng.choice(_BODY_TYPES),
        "vehicle_make": rng.choice(
            _RARE_MAKES if rng.random() < 0.05 else _COMMON_MAKES
        ),
        "violation_precinct": rng.choice(_PRECINCTS),
        "issuer_precinct": rng.choice(_PRECINCTS),
        "violation_time": rng.choice(_EDGE_CASE_TIMES) if rng.random() < 0.2 else time,
    }


def _generate_feed(rng, tickets):
    records = []
    for feed_id in rng.sample(range(-50, 5000), 400):
        payload = rng.choice(
            [
                _generate_ticket(rng),
                _generate_ticket(rng),
                rng.choice(records or tickets),
            ]
        )
        payload = rng.choice(tickets) if rng.random() < 0.2 else payload
        offset = timedelta(days=3 * rng.randrange(12), hours=rng.choice([0, 2, 6]))
        offset += timedelta(microseconds=rng.choice([-1, 0, 1]))
        published_at = datetime(2017, 3, 3) + offset
        records.append({**payload, "feed_id": feed_id, "published_at": published_at})
    records += rng.choices(records, k=40) + [records[0]] * 30
    rng.shuffle(records)
    return records


def _generate_lines(rng):
    header = ",".join(EXPORT_HEADER)
    file_lines = [("only header.csv", header), ("nulls.csv", "," * 9)]
    for file_name, date_format, quote_all, error_rate in [
        ("plain.csv", "{0.year:04d}-{0:%m-%d}", False, 0),
        ("_quoted 100%+é=.csv", "{0:%m/%d}/{0.year:04d}", True, 0.1),
        ("007", "{0.year:04d}-{0:%m-%d}", False, 0.6),
    ]:
        file_lines.append((file_name, header))
        for _ in range(250):
            ticket = _generate_ticket(rng)
            ticket["issue_date"] = ticket["issue_date"] and date_format.format(
                ticket["issue_date"]
            )
            fields = ["" if v is None else str(v) for v in ticket.values()]
            if rng.random() < error_rate:
                pos = rng.choice([0, 3, 3, 4, 7, 8])
                fields[pos] = rng.choice(
                    _EDGE_CASE_DATE_STRINGS if pos == 3 else _EDGE_CASE_NUMBERS
                )
            line = ",".join(_quoted(field, quote_all) for field in fields)
            if rng.random() < error_rate / 2:
                pos = rng.randrange(len(line))
                line = rng.choice(
                    ["", header, line[:pos], f"{line},", f'{line[:pos]}"{line[pos:]}']
                )
            file_lines.append((file_name, line))
    return [
        {"line_id": i, "file_name": file_name, "line_text": text}
        for i, (file_name, text) in enumerate(file_lines)
    ]


def _quoted(field, quote_all):
    needs_quotes = quote_all or "," in field or '"' in field
    return '"' + field.replace('"', '""') + '"' if needs_quotes else field
