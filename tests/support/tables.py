"""Write and read small crash tables. All rows are synthetic; malformed values are intentional."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from roadledger.schemas import RECORD_SCHEMAS, SCHEMAS, TEXT, get_required_fields


def write_table(path, table: str, rows) -> None:
    """Write dict rows to a single Parquet file, filling missing columns with null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table])), path
    )


def write_tables(folder, **rows_by_table) -> str:
    """Write every table to `folder`; tables not provided are written empty."""
    for table in SCHEMAS:
        write_table(f"{folder}/{table}.parquet", table, rows_by_table.get(table, []))
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def vin(number: int) -> str:
    return f"TEST{number:013d}"


def make_csv_lines(file_id: int, table: str, *lines: str) -> list[dict]:
    """Build the `csv_lines` rows for one file."""
    return [
        {
            "file_id": file_id,
            "line_nbr": line_number,
            "table_name": table,
            "line_text": line,
        }
        for line_number, line in enumerate(lines, 1)
    ]


_FACTORS = "NONE|NA|NONE|NA|NONE|NA|HAD BEEN DRINKING|UNDER INFLUENCE - ALCOHOL|DROWSY|BAD TURN|"
_DAMAGE = (
    "NO DAMAGE|DAMAGED 1|DAMAGED 4|DAMAGED 5|DAMAGED 6|DAMAGED 7 HIGHEST|DAMAGED 7|DAMAGED 93"
    "|DAMAGED X| DAMAGED 2|NA"
)
_CODES = "NA|98| 98|07|+5|-3\t|9X|1.5|1e3|٣|2147483648|-|"
# Pipe-delimited candidate values for each text column.
_LABELS = {
    "veh_body_styl_id": (
        "SEDAN, 4-DOOR|VAN|VAN|MOTORCYCLE|POLICE MOTORCYCLE|Motorcycle|NA|UNKNOWN|NOT REPORTED"
        "|OTHER  (EXPLAIN IN NARRATIVE)|OTHER (EXPLAIN IN NARRATIVE)|"
    ),
    "veh_make_id": (
        'ALPHA|ALPHA|BETA, SONS & CO|ŠIGMA|alpha|"Q"|TWO\nLINES|𝒵|ｚ|NA|NA '
        "|OTHER (EXPLAIN IN NARRATIVE)|OTHER  (EXPLAIN IN NARRATIVE)|"
    ),
    "veh_hnr_fl": "Y|N|N|N|N|N|N|N|y|",
    "veh_lic_state_id": "VEL|" * 20 + _CODES + "|".join(f"S{n}" for n in range(20)),
    "veh_color_id": "RED|RED|RED|JET|JET|ASH|prl|" + _CODES,
    "contrib_factr_1_id": _FACTORS,
    "contrib_factr_2_id": "NA|" * 20 + _FACTORS,
    "contrib_factr_p1_id": "NA|" * 20 + "Had Been Drinking|" + _FACTORS,
    "veh_dmag_scl_1_id": _DAMAGE,
    "veh_dmag_scl_2_id": _DAMAGE,
    "fin_resp_type_id": (
        "INSURANCE BINDER|LIABILITY INSURANCE POLICY|PROOF OF LIABILITY INSURANCE|BOND|NA"
    ),
    "veh_mod_year": "2018|NA|9999",
    "prsn_type_id": "DRIVER|DRIVER|DRIVER|DRIVER OF MOTORCYCLE|Driver|PASSENGER|PEDESTRIAN",
    "prsn_gndr_id": "MALE|MALE|MALE|MALE|FEMALE|male|UNKNOWN|",
    "prsn_injry_sev_id": (
        "KILLED|KILLED|KILLED|KILLED|SERIOUS INJURY|MINOR INJURY|POSSIBLE INJURY|NOT INJURED|Killed"
    ),
    "prsn_airbag_id": "NOT DEPLOYED|NOT DEPLOYED|NOT DEPLOYED |DEPLOYED, WHEEL|DEPLOYED|NOT FITTED",
    "prsn_ethnicity_id": "GROUP A|GROUP B|GROUP C|NA|UNKNOWN|Unknown",
    "drvr_lic_type_id": "DRIVER LICENSE|COMMERCIAL DRIVER LIC.|COMMERCIAL DRIVER LIC|UNLICENSED",
    "drvr_lic_state_id": "Other|Other|Other|OTHER|Northland|Southland|NA",
    "drvr_zip": "00317|00317-0000|317|48928|97539|11111|22222|UNKNOWN|",
    "prsn_age": "0|9|010|35|119|120|0035|-1|30S|NA|42\n| 42",
    "prsn_rest_id": "BELT|NONE|HELMET",
    "charge": (
        'SPEEDING|SPEEDING|UNSAFE SPEED|speeding| SPEEDING\t|PASSED "STOP" SIGN|LEFT, THEN RIGHT'
        '|BACK\\SLASH\\|\\"|SIN PÓLIZA|LINE\nBREAK|CR\rAND\r\nLF|""|"| |#1|NA|DRUNK||'
        + 'LONG "TEXT", ' * 900
    ),
    "citation_nbr": "CT01|0042|NA| PENDING |",
    "damaged_property": (
        'NONE|NONE|NONE|none|NONE SEEN|FENCE AND FENCE|café awning|6" PIPE,OF WALL2WALL|\n|'
    ),
    "drvr_lic_endors_id": "NONE|MOTORCYCLE|Motorcycle|TANKER",
    "drvr_lic_restric_id": "NONE|UNKNOWN|DAYLIGHT HOURS|",
}
_TIMESTAMPS = [
    parse_utc(start) + timedelta(microseconds=offset)
    for start in (
        "1969-12-31T23:30:00",
        "2022-01-31T23:59:59.999999",
        "2022-02-01T03:00:00",
        "2022-12-15T12:00:00",
        "2023-01-01T00:00:00",
        "2023-01-08T00:00:00",
        "2023-11-05T06:30:00",
    )
    for offset in (0, 1, 600_000, 1_400_000, 3_600_000_000, 3_600_000_001)
]


def _messy_value(rng: random.Random, column: str):
    if rng.random() < 0.05:
        return None
    if column == "crash_id":
        return 5_000_000_000 if rng.random() < 0.2 else rng.randrange(-20, 500)
    if column in ("unit_nbr", "prsn_nbr"):
        return rng.choice([1, 1, 1, 2, 2, rng.randrange(40)])
    if column.endswith("_cnt"):
        return (
            rng.choice([0, 0, 0, 0, 1, 1, 2, -1]) if rng.random() < 0.995 else 2**31 - 1
        )
    if column.endswith("_ts"):
        return rng.choice(_TIMESTAMPS)
    if column == "vin":
        return rng.choice(
            [vin(rng.randrange(900))] * 12 + ["É" * 17, "NA", vin(0) + "0"]
        )
    return rng.choice(_LABELS[column].split("|"))


def _messy_file(rng: random.Random, table: str) -> list[str]:
    columns = [field.name for field in get_required_fields(table)]
    integer_columns = [
        field.name for field in get_required_fields(table) if field.dataType != TEXT
    ]
    columns += rng.choice([[], [], [], ["note"], ["note", "note"], ["crash_id"]])
    rng.shuffle(columns)
    quote_all = rng.random() < 0.3
    line_ending = rng.choice(["", "\r"])

    def format_record(values) -> str:
        texts = [
            "" if value is None else " ".join(str(value).splitlines())
            for value in values
        ]
        return ",".join(
            (
                '"' + text.replace('"', '""') + '"'
                if quote_all or set(text) & set('",')
                else text
            )
            for text in texts
        )

    def generate_line() -> str:
        values = [
            "a, b" if name == "note" else _messy_value(rng, name) for name in columns
        ]
        if rng.random() < 0.15:
            edge_cases = "+7|007|1.0| 1|1e2|-|٣|2147483648|-2147483648|9223372036854775808".split(
                "|"
            )
            values[columns.index(rng.choice(integer_columns))] = rng.choice(edge_cases)
        text = format_record(values)
        malformed_lines = [
            "",
            text + ",",
            text[: len(text) // 2],
            text + '"',
            'x"' + text,
            format_record(columns),
        ]
        return rng.choice(malformed_lines) if rng.random() < 0.15 else text

    bom = rng.choice(["", "\N{BYTE ORDER MARK}"])
    convert_case = rng.choice([str.upper, str.lower])
    header = bom + format_record(map(convert_case, columns))
    header = rng.choice([header] * 9 + ["", header + ',"', header.replace("_", "-", 1)])
    body = [generate_line() for _ in range(rng.choice([0, 5, 90, 90]))]
    return [text + line_ending for text in [header, *body]]


def messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables with nulls, duplicates, ties, label variants, edge-case text and key skew."""
    rng = random.Random(seed)
    tables = {}
    for table, schema in RECORD_SCHEMAS.items():
        row_count = 1200 if table in ("units", "primary_person") else 400
        rows = [
            {name: _messy_value(rng, name) for name in schema.names}
            for _ in range(row_count)
        ]
        tables[table] = [*rows, *rng.choices(rows, k=row_count // 20), {}, {}]

    table_names = [*RECORD_SCHEMAS] * 8
    lines = [
        line
        for index, table in enumerate(table_names)
        for line in make_csv_lines(index // 2, table, *_messy_file(rng, table))
    ]
    for table in RECORD_SCHEMAS:
        # Add a file with line 1 missing and the header on line 2.
        lines += make_csv_lines(900, table, "", *_messy_file(rng, table))[1:]
    tables["csv_lines"] = [*lines, *make_csv_lines(901, "weather", "crash_id", "1")]
    rng.shuffle(tables["csv_lines"])
    return tables
