"""Reference implementations of the measurement jobs, parsing each file with the standard library's XML parser."""

from __future__ import annotations

import json
import math
import re
import statistics
from datetime import datetime, timedelta
from functools import cache
from itertools import pairwise
from types import SimpleNamespace
from xml.etree import ElementTree

from tests.support import group_by, drop_nulls, read_table_rows

DAYS = ("2015-07-21", "2015-07-20")
HALF_HOUR = timedelta(minutes=30)


def as_int32(text):
    return (
        int(text)
        if re.fullmatch(r"[+-]?[0-9]+", text or "") and -(2**31) <= int(text) < 2**31
        else None
    )


def parse_local_time(text):
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if len(text) == 19 else None
    except ValueError:
        return None


def _tokenize(text):
    tokens = (text or "").split(" ")
    while text and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


def _id_after(text, marker):
    digits = (
        re.search("[0-9]+", text[text.index(marker) :])
        if marker in (text or "")
        else None
    )
    return digits and as_int32(digits[0])


@cache
def tables_by_group(data_dir):
    lines = (
        row.line_text.split(",") + [""]
        for row in sorted(
            read_table_rows(data_dir, "pm_group_lines"), key=lambda r: r.line_no
        )
    )
    return {
        as_int32(fields[0]): fields[1]
        for fields in lines
        if as_int32(fields[0]) is not None and fields[1]
    }


@cache
def allowed(data_dir):
    lines = (
        row.line_text.split(",") + [""]
        for row in read_table_rows(data_dir, "pm_counter_lines")
    )
    return {
        tuple(fields[0].split("|", 1))
        for fields in lines
        if "|" in fields[0] and as_int32(fields[1]) is not None
    }


def schema_counters(data_dir, table):
    (schema_json,) = (
        row.schema_text
        for row in read_table_rows(data_dir, "pm_schemas")
        if row.schema_name == table
    )
    return [
        field["name"]
        for field in json.loads(schema_json)["fields"]
        if field["name"].startswith("C")
    ]


def _parse_file(file):
    file.groups, file.begintime = [], ""
    try:
        root = ElementTree.fromstring(file.xml_text.replace("\n", ""))
    except ElementTree.ParseError:
        return "malformed"
    header = (
        root.find("{*}fileHeader/{*}measCollec")
        if root.tag.endswith("measCollecFile")
        else None
    )
    file.header_time = "" if header is None else header.get("beginTime", "")
    if len(file.header_time) < 19:
        return "bad_begintime"
    file.begintime = file.header_time.replace("T", " ", 1)[:19]
    groups = [
        SimpleNamespace(
            file=file,
            pos=pos,
            id=as_int32(info.get("measInfoId")),
            ids=_tokenize(info.findtext("{*}measTypes")),
            objects=[
                (v.get("measObjLdn"), _tokenize(v.findtext("{*}measResults")))
                for v in info.findall("{*}measValue")
            ],
        )
        for pos, info in enumerate(root.findall("{*}measData/{*}measInfo"), start=1)
    ]
    if any(group.id is None for group in groups):
        return "bad_group_id"
    file.groups = groups
    return "ok"


@cache
def files(data_dir):
    pm_files = sorted(
        read_table_rows(data_dir, "pm_files"), key=lambda file: file.file_path
    )
    for file in pm_files:
        file.status = _parse_file(file)
    return pm_files


def groups(data_dir):
    return [group for file in files(data_dir) for group in file.groups]


@cache
def objects(data_dir):
    """Return the measured objects of known groups in merge order, where later values overwrite earlier ones."""
    parsed_objects = []
    for group in groups(data_dir):
        table, file = tables_by_group(data_dir).get(group.id), group.file
        for pos, (name, entries) in enumerate(group.objects if table else [], start=1):
            ids = [
                _id_after(file.file_path, "RNC"),
                _id_after(name, "Label="),
                _id_after(name, "CellID="),
            ]
            target_ids = (
                [None, None]
                if table == "HSPA"
                else [_id_after(name, "UMTS:"), _id_after(name, "Cell ID")]
            )
            key = (
                (file.begintime, *ids)
                if table == "HSPA"
                else (file.begintime, *ids, *target_ids, file.file_path)
            )
            readings = [
                (value_pos, f"C{i}", entry)
                for value_pos, (i, entry) in enumerate(zip(group.ids, entries), start=1)
            ]
            readings = [
                reading
                for reading in readings
                if (table, reading[1]) in allowed(data_dir)
            ]
            invalid_values = [
                r[1:]
                for r in readings
                if not re.fullmatch(
                    r"NIL|null|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", r[2], re.ASCII
                )
            ]
            error = (
                ("bad_key", None, None)
                if None in key
                else ("bad_value", *invalid_values[0]) if invalid_values else None
            )
            parsed_objects.append(
                SimpleNamespace(
                    file=file,
                    place=(file.file_path, group.pos, pos),
                    table=table,
                    name=name,
                    ids=ids + target_ids,
                    key=key,
                    record_key=None if None in key else "|".join(map(str, key)),
                    fault=error,
                    values=[
                        (value_pos, c, None if v in ("NIL", "null") else float(v))
                        for value_pos, c, v in ([] if error else readings)
                    ],
                )
            )
    return parsed_objects


def on_load_days(file):
    return file.begintime[:10] in DAYS


def is_timely(file):
    return file.begintime[:10] in [
        str((file.arrived_at - timedelta(hours=hours)).date()) for hours in (5, 29)
    ]


def build_wide_rows(data_dir, table, file_filter=on_load_days):
    rows = {}
    for obj in objects(data_dir):
        if obj.table == table and not obj.fault and file_filter(obj.file):
            rows.setdefault(obj.key, {}).update(
                {c: v for _, c, v in obj.values if v is not None}
            )
    counters = schema_counters(data_dir, table)
    return [(*key, *map(values.get, counters)) for key, values in rows.items()]


def pm_load_hspa(data_dir):
    return build_wide_rows(data_dir, "HSPA")


def pm_load_umtscell(data_dir):
    return build_wide_rows(data_dir, "UMTSCELL")


def pm_load_restart(data_dir):
    for key, rows in group_by(
        pm_load_umtscell(data_dir), lambda row: (row[0][:10], row[1])
    ).items():
        first_counter_values = drop_nulls(row[7] for row in rows)
        yield (
            *key,
            len(rows),
            len({r[6] for r in rows}),
            sum(len(drop_nulls(r[7:])) for r in rows),
            sum(first_counter_values) if first_counter_values else None,
        )


def pm_load_strict(data_dir):
    invalid_objects = group_by(
        (
            o
            for o in objects(data_dir)
            if o.fault and o.table == "HSPA" and on_load_days(o.file)
        ),
        lambda o: o.file.sender,
    )
    for sender, sender_files in group_by(
        files(data_dir), lambda file: file.sender
    ).items():
        n_invalid_files = sum(
            f.status != "ok" and (f.status != "bad_group_id" or on_load_days(f))
            for f in sender_files
        )
        if n_invalid_files or invalid_objects[sender]:
            yield sender, len(sender_files), n_invalid_files, len(
                invalid_objects[sender]
            ), "failed", 0
        else:
            rows = build_wide_rows(
                data_dir,
                "HSPA",
                lambda file: file.sender == sender and on_load_days(file),
            )
            yield sender, len(sender_files), 0, 0, "loaded", len(rows)


def pm_backfill_days(data_dir):
    for table, n_keys in (("HSPA", 4), ("UMTSCELL", 7)):
        for day, rows in group_by(
            build_wide_rows(data_dir, table, lambda file: True), lambda row: row[0][:10]
        ).items():
            value_counts = [len(drop_nulls(row[n_keys:])) for row in rows]
            yield (
                table,
                day,
                len(rows),
                len({r[0] for r in rows}),
                len({r[1] for r in rows}),
                value_counts.count(0),
                sum(value_counts),
            )


def pm_file_audit(data_dir):
    for file in files(data_dir):
        role = dict(zip(DAYS, ("current", "previous"))).get(
            file.begintime[:10], "other"
        )
        summary = (
            file.begintime,
            role,
            len(file.groups),
            sum(len(group.objects) for group in file.groups),
        )
        yield file.file_path, file.status, *(
            summary if file.status == "ok" else [None] * 4
        )


def pm_object_keys(data_dir):
    return [
        (*o.place, o.table, o.file.begintime, *o.ids, o.record_key)
        for o in objects(data_dir)
    ]


def pm_counter_values(data_dir):
    return [
        (*o.place, value_pos, o.table, o.record_key, c, v)
        for o in objects(data_dir)
        for value_pos, c, v in o.values
    ]


def pm_object_quarantine(data_dir):
    return [
        (*o.place, o.table, o.file.begintime, o.name, *o.fault)
        for o in objects(data_dir)
        if o.fault
    ]


def pm_group_inventory(data_dir):
    for (sender, group_id), occurrences in group_by(
        groups(data_dir), lambda g: (g.file.sender, g.id)
    ).items():
        length_diffs = [
            len(entries) - len(group.ids)
            for group in occurrences
            for _, entries in group.objects
        ]
        counts = (
            len(length_diffs),
            sum(n < 0 for n in length_diffs),
            sum(n > 0 for n in length_diffs),
            sum(map(abs, length_diffs)),
        )
        yield sender, group_id, tables_by_group(data_dir).get(group_id), len(
            {g.file.file_path for g in occurrences}
        ), *counts


def pm_counter_coverage(data_dir):
    for table in ("HSPA", "UMTSCELL"):
        table_groups = [
            group
            for group in groups(data_dir)
            if tables_by_group(data_dir).get(group.id) == table
        ]
        reports = group_by(
            {(f"C{i}", g.file.file_path) for g in table_groups for i in g.ids if i},
            lambda pair: pair[0],
        )
        allow_list = {c for t, c in allowed(data_dir) if t == table}
        fields = schema_counters(data_dir, table)
        for counter in {*reports, *allow_list, *fields}:
            findings = {
                "not_in_schema": counter in allow_list and counter not in fields,
                "never_reported": not reports[counter],
                "not_allowed": counter not in allow_list,
                "loaded": True,
            }
            yield (
                table,
                counter,
                counter in allow_list,
                counter in fields,
                len(reports[counter]),
                next(filter(findings.get, findings)),
            )


def pm_merge_conflicts(data_dir):
    for key, rows in group_by(
        (r for r in pm_counter_values(data_dir) if r[7] is not None), lambda r: r[4:7]
    ).items():
        values = [row[7] for row in rows]
        if len(set(values)) > 1:
            yield *key, len(rows), len({row[0] for row in rows}), min(values), max(
                values
            ), values[-1], rows[-1][0]


def pm_layout_changes(data_dir):
    for history in group_by(groups(data_dir), lambda g: (g.file.sender, g.id)).values():
        for old, new in pairwise(
            sorted(history, key=lambda g: (g.file.begintime, g.file.file_path, g.pos))
        ):
            if old.ids != new.ids:
                changes = sorted({*new.ids} - {*old.ids}), sorted(
                    {*old.ids} - {*new.ids}
                )
                yield new.file.file_path, new.pos, new.file.sender, new.id, new.file.begintime, *changes


def pm_delivery_delays(data_dir):
    valid_files = [
        file
        for file in files(data_dir)
        if file.status == "ok" and parse_local_time(file.begintime)
        if re.fullmatch(r".{10}T.{8}(\.\d+)?(Z|[+-]\d\d:\d\d)", file.header_time)
    ]
    for key, daily_files in group_by(
        valid_files, lambda file: (file.sender, file.begintime[:10])
    ).items():
        delays = [
            math.floor(f.arrived_at.timestamp())
            - math.floor(datetime.fromisoformat(f.header_time).timestamp())
            - 1800
            for f in daily_files
        ]
        yield (
            *key,
            len(daily_files),
            sum(d < 0 for d in delays),
            sum(d > 3600 for d in delays),
            float(statistics.median(delays)),
            max(delays),
        )


def pm_missing_periods(data_dir):
    valid_files = [
        f
        for f in files(data_dir)
        if on_load_days(f)
        and parse_local_time(f.begintime)
        and any(g.objects for g in f.groups)
    ]
    for sender, sender_files in group_by(valid_files, lambda file: file.sender).items():
        periods = {
            time.replace(minute=time.minute // 30 * 30, second=0)
            for time in (parse_local_time(f.begintime) for f in sender_files)
        }
        for period, next_period in pairwise(sorted(periods)):
            if next_period - period > HALF_HOUR:
                yield sender, str(period + HALF_HOUR), str(next_period), (
                    next_period - period
                ) // HALF_HOUR - 1


def pm_value_accounting(data_dir):
    objects_by_position = {obj.place: obj for obj in objects(data_dir)}
    outcome_counts = {}
    for group in groups(data_dir):
        table = tables_by_group(data_dir).get(group.id)
        file = group.file
        for pos, (_, entries) in enumerate(group.objects, start=1):
            counts = outcome_counts.setdefault(
                (file.sender, file.begintime[:10], table), [0] * 6
            )
            for i, entry in enumerate(entries):
                drop_conditions = (
                    table is None,
                    table is not None
                    and objects_by_position[file.file_path, group.pos, pos].fault
                    is not None,
                    i >= len(group.ids),
                    i < len(group.ids)
                    and (table, f"C{group.ids[i]}") not in allowed(data_dir),
                    entry in ("NIL", "null"),
                )
                counts[(*drop_conditions, True).index(True)] += 1
    return [(*key, sum(counts), *counts) for key, counts in outcome_counts.items()]
