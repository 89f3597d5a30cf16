"""Brute-force reference implementations of the jobs that cannot be expressed in SQL."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from operator import itemgetter

from roadledger.plans.standard.registry import ANALYSES
from roadledger.plans.statements import load_job_sql
from roadledger.schemas import (
    BIGINT,
    FACTOR_COLUMNS,
    RECORD_TABLES,
    TEXT,
    get_required_fields,
)
from tests.support.compare import run_sql, to_tuples


def parse_record(line: str) -> list[str] | None:
    """Parse an RFC 4180 record character by character; return its fields, or None if malformed."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (character == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += character
            state = {"start": "bare", "closed": "quoted"}.get(state, state)
    return None if state == "quoted" else fields


def _classify_line(table: str, header: str, line: str) -> tuple[str, dict | None]:
    if not line:
        return "blank", None
    columns = parse_record(header.removeprefix("\N{BYTE ORDER MARK}").lower()) or []
    if any(columns.count(field.name) != 1 for field in get_required_fields(table)):
        return "bad_header", None
    values = parse_record(line)
    if values is None or len(values) != len(columns):
        return "malformed", None
    row = {}
    for field in get_required_fields(table):
        row[field.name] = value = values[columns.index(field.name)] or None
        if value and field.dataType != TEXT:
            bound = 2**63 if field.dataType == BIGINT else 2**31
            if (
                not re.fullmatch("[+-]?[0-9]+", value)
                or not -bound <= int(value) < bound
            ):
                return "bad_integer", None
            row[field.name] = int(value)
    return "accepted", row


def classify_lines(lines: list[dict]) -> list[dict]:
    """Return each data line of a known table with its `outcome` and, if accepted, parsed `row`."""
    key = itemgetter("table_name", "file_id", "line_nbr")
    text_by_key = {key(line): line["line_text"].removesuffix("\r") for line in lines}
    classified = []
    for line in lines:
        table, file_id, line_number = key(line)
        if line_number != 1 and table in RECORD_TABLES:
            outcome, row = _classify_line(
                table, text_by_key.get((table, file_id, 1), ""), text_by_key[key(line)]
            )
            classified.append({**line, "outcome": outcome, "row": row})
    return classified


def accepted_tables(lines: list[dict]) -> dict[str, list[dict]]:
    accepted = [line for line in classify_lines(lines) if line["row"]]
    return {
        table: [line["row"] for line in accepted if line["table_name"] == table]
        for table in RECORD_TABLES
    }


def empty_strings_to_null(rows: list[dict]) -> list[dict]:
    """Replace empty strings with null, since CSV cannot distinguish the two."""
    return [
        {name: None if value == "" else value for name, value in row.items()}
        for row in rows
    ]


def expected_report_rows(folder: str, analysis_numbers=range(1, 11)) -> list[tuple]:
    """Compute the expected `read_reports` rows by running the reference SQL on `folder`."""
    expected = []
    for analysis in ANALYSES:
        if analysis.number in analysis_numbers:
            rows = to_tuples(run_sql(folder, load_job_sql(analysis.run)))
            for row_no, (*labels, value) in enumerate(
                rows if analysis.ranked else sorted(rows), 1
            ):
                expected.append(
                    (analysis.number, row_no, *[*labels, None, None][:2], value)
                )
    return expected


def components(nodes, edges) -> list[tuple]:
    """Find connected components by BFS; return (node, smallest member, component size) tuples."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    result = {}
    for start in sorted(nodes):
        if start not in result:
            members, frontier = {start}, {start}
            while frontier:
                frontier = {
                    neighbour for node in frontier for neighbour in neighbours[node]
                } - members
                members |= frontier
            result.update({node: (node, start, len(members)) for node in members})
    return list(result.values())


def _filter_valid_vins(units: list[dict]) -> list[dict]:
    return [row for row in units if len(row["vin"] or "") == 17]


def crash_networks(units: list[dict]) -> list[tuple]:
    crashes_by_vin = defaultdict(list)
    for row in _filter_valid_vins(units):
        if row["crash_id"] is not None:
            crashes_by_vin[row["vin"]].append(row["crash_id"])
    edges = [
        pair
        for crashes in crashes_by_vin.values()
        for pair in zip(crashes, crashes[1:])
    ]
    return components({row["crash_id"] for row in units} - {None}, edges)


def link_distances(units: list[dict], max_hops: int = 5) -> list[tuple]:
    vins_by_crash = defaultdict(set)
    for row in _filter_valid_vins(units):
        vins_by_crash[row["crash_id"]].add(row["vin"])
    vins_by_crash.pop(None, None)
    nearest = {
        row["vin"]: (0, row["vin"])
        for row in _filter_valid_vins(units)
        if row["veh_hnr_fl"] == "Y"
    }
    for _ in range(max_hops):
        previous = dict(nearest)
        for vins in vins_by_crash.values():
            if candidates := [previous[vin] for vin in vins if vin in previous]:
                hops, source = min(candidates)
                for vin in vins:
                    nearest[vin] = min(
                        nearest.get(vin, (hops + 1, source)), (hops + 1, source)
                    )
    return [(vin, *hops_and_source) for vin, hops_and_source in nearest.items()]


def factor_sets(units: list[dict]) -> list[tuple]:
    factors_by_crash = defaultdict(set)
    for row in units:
        factors_by_crash[row["crash_id"]] |= {row[name] for name in FACTOR_COLUMNS} - {
            None,
            "NA",
            "NONE",
        }
    factors_by_crash.pop(None, None)
    fatal_crashes = {row["crash_id"] for row in units if (row["death_cnt"] or 0) > 0}
    crashes_by_itemset = defaultdict(set)
    for crash_id, factors in factors_by_crash.items():
        for size in range(1, len(factors) + 1):
            for itemset in combinations(sorted(factors), size):
                crashes_by_itemset[itemset].add(crash_id)
    return [
        (list(itemset), len(crashes), len(crashes & fatal_crashes))
        for itemset, crashes in crashes_by_itemset.items()
        if len(crashes) >= 5 and len(crashes) * 5000 >= len(factors_by_crash)
    ]


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def spelling_map(charges: list[dict]) -> list[tuple]:
    normalized = (
        re.sub(r"(?a)\s+", " ", (row["charge"] or "").upper()).strip(" ")
        for row in charges
    )
    counts = Counter(filter(None, normalized))
    frequent_spellings = [
        text for text, count in counts.items() if count * 500 >= counts.total()
    ]
    result = []
    for text, count in counts.items():
        candidates = [
            (
                0 if text == spelling else edit_distance(text, spelling),
                -counts[spelling],
                spelling,
            )
            for spelling in frequent_spellings
            if abs(len(text) - len(spelling)) <= 2
        ]
        distance, _, nearest = min(candidates, default=(3, 0, None))
        result.append(
            (text, count, *((nearest, distance) if distance <= 2 else (None, None)))
        )
    return result
