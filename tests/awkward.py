"""Small synthetic test tables with nulls, duplicates, hot keys and malformed values."""

import random
from datetime import date, timedelta

from ridgebeam.contractors.profiles import COUNT_COLUMNS
from tests.support import make_permit

EDGE_CASE_TEXTS = [
    "Convert garage to ADU",
    "new A.D.U, rear",
    "a\nd\nu",
    "a\rd\u2028u",
    "AB\u00a0\u2003 68 unit",
    " sb 9",
    "slab 4\nab 5",
    "ADU with FIREplace",
    "Supplemental to the adu",
    'Dewlling, 12" slab \\ "wall"\\',
    "  accessory\r\nunit\r",
    "# 後院小屋 adu",
    '"',
    '""',
    " ",
    "",
    None,
]
BAD_DATES = [
    None,
    "",
    "N/A",
    "02/30/2019",
    "13/01/2019",
    "2019-1-5",
    " 1/5/2019",
    "1/5/19",
    "01/05/2019x",
]
COUNT_TEXTS = [
    None,
    "",
    "1 project",
    "9 projects",
    " 7 ",
    "-2 projects",
    "1.2K projects",
    "3 Projects",
    "9" * 19,
]
_HOT_ID, _HOT_LICENSE = "18010-10000-00001", 7


def generate_tables(seed: int = 5) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def maybe_replace(default, *edge_cases):
        return default if rng.random() < 0.93 else rng.choice(edge_cases)

    def make_date_string(day: date) -> str | None:
        variants = [
            f"{day:%m/%d/%Y}",
            f"{day.month}/{day.day}/{day.year} 12:00:00 AM",
            f"{day}",
            f"{day}T23:59:59\n",
        ]
        return maybe_replace(rng.choice(variants), *BAD_DATES)

    permits = []
    public_feed = []
    requests = []
    descriptions = []
    for serial in range(1, 260):
        prefix = f"{rng.choice(['16', '17', '18', '20'])}{rng.choice(['010', '014', '016', '020'])}"
        valid_id = (
            _HOT_ID if serial == 1 else f"{prefix}-1000{rng.choice('001')}-{serial:05d}"
        )
        permit_id = maybe_replace(
            valid_id,
            None,
            "",
            valid_id.replace("-", " "),
            f"{valid_id}-R1",
            f"{prefix}--",
            prefix,
        )
        start = date(2012, 10, 1) + timedelta(rng.randrange(3100))
        n_inspections = rng.randrange(3, 12)
        for _ in range(150 if serial == 1 else rng.choice([1, 1, 1, 2, 3])):
            issue_date = maybe_replace(
                start - timedelta(rng.randrange(300)),
                date(start.year, 1, 1),
                date(2017, 1, 1),
            )
            row = make_permit(
                permit_id,
                maybe_replace(
                    rng.choice(
                        [_HOT_LICENSE, rng.randrange(1, 90), rng.randrange(1, 90)]
                    ),
                    None,
                    0,
                    -1,
                ),
                permit_type=maybe_replace(
                    rng.choice(["Bldg-New", "Bldg-Addition", "Bldg-Alter/Repair"]),
                    "Bldg-New ",
                    None,
                ),
                status=maybe_replace("CofO Issued", "OK for Cofc", "OK for CofC", None),
                issue_date=make_date_string(issue_date),
                status_date=make_date_string(
                    start
                    + timedelta(
                        maybe_replace(
                            n_inspections * rng.randrange(6, 30), -5, 990, 1000
                        )
                    )
                ),
                work_description=rng.choice(EDGE_CASE_TEXTS),
                valuation=maybe_replace(rng.random() * 1e6, None, float("nan"), 1e-7),
            )
            permits += [row] * maybe_replace(1, 2)
        for inspection_no in range(n_inspections):
            day = make_date_string(start + timedelta(inspection_no // 2))
            inspection_type = rng.choice(["Frame", "frame", "Éaves", "", None])
            result = maybe_replace(
                "Approved", "Approved ", "APPROVED", "Not Approved", None
            )
            feeds = rng.choice(
                ["public", "public", "public public", "scraped", "public scraped"]
            ).split()
            public_id = permit_id and maybe_replace(
                permit_id.replace("-", " "), permit_id, permit_id + " "
            )
            row = {
                "permit": public_id,
                "inspection_date": day,
                "inspection_type": inspection_type,
                "inspection_result": result,
            }
            public_feed += [row] * feeds.count("public")
            if "scraped" in feeds:
                requests.append(
                    {
                        "permit_id": valid_id,
                        "request_date": day,
                        "section_name": inspection_type,
                        "request_status": result,
                    }
                )
        descriptions += [
            {"permit_id": valid_id, "full_description": rng.choice(EDGE_CASE_TEXTS)}
            for _ in range(serial % 3)
        ]

    profiles = [
        {
            "license_no": maybe_replace(rng.randrange(1, 120), None),
            "insurer": rng.choice(EDGE_CASE_TEXTS),
        }
        | {
            "numb_revs": rng.choice([None, 0, 4]),
            "rate": rng.choice([None, float("nan"), -1.0, 4.5]),
        }
        | {name: rng.choice(COUNT_TEXTS) for name in COUNT_COLUMNS}
        for _ in range(150)
    ]
    registry = [
        {"license_no": rng.choice([None, _HOT_LICENSE, *rng.sample(range(1, 120), 4)])}
        | {
            "business_name": rng.choice(EDGE_CASE_TEXTS),
            "expires_on": rng.choice([None, date(2021, 2, 28)]),
        }
        for _ in range(120)
    ]
    csv_fragments = [
        "a",
        " b ",
        ",",
        ",",
        ",",
        '"',
        '""',
        "12",
        "https://directory.example/x",
    ]
    lines = ["name,bz_score,projects,link\r", "\r", "", "name,bz_score,projects,link"]
    lines += [
        "".join(rng.choices(csv_fragments, k=rng.randrange(12)))
        + rng.choice(["", "\r"])
        for _ in range(400)
    ]

    def assign_shards(rows: list[dict]) -> list[dict]:
        return [
            row | {"shard": rng.choice([2, 10, 11]), "row_no": i}
            for i, row in enumerate(rows)
        ]

    return {
        "permits": permits,
        "inspections": public_feed,
        "inspection_requests": assign_shards(requests),
        "full_descriptions": assign_shards(descriptions),
        "profiles": assign_shards(profiles),
        "license_registry": registry,
        "listing_lines": [
            {"line_no": 3 * i, "line_text": line} for i, line in enumerate(lines)
        ],
    }
