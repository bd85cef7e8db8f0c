"""Parsing delivered ``;``-separated lines, against a plain Python parser of the same rule."""

from __future__ import annotations

import csv
import os
import re
from collections import Counter

import pytest

from roadtally.plans import layers
from roadtally.session import read_lines
from roadtally.sources.delimited import (
    field_loss_audit,
    parse_all_kinds,
    parse_delimited_lines,
    read_delimited_files,
    typed_row_counts,
)
from roadtally.tables import ACCIDENTS, CSV_LINES_SCHEMA, PERSONS, SPECS, TABLE_ORDER

# Made-up delivered files, with the defects the parser must survive.
FILES = {
    "caract-2024-a.csv": [
        '﻿"Num_Acc";"jour";"mois";"an";"hrmn";"lum";"dep";"com";"agg";"int";"atm";"col";"adr";"lat";"long"',
        '"202400000001";"7";"5";"2024";"16:59";"1";"30";"30608";"1";"1";"1";"7";"154 PLACE DES PEUPLIERS";"49,3706";"0,5747"',
        '"202400000002";" -1";"10";"2024";"23:59";"3";"2A";"2A004";"2";"1";"2";"3";"AVENUE DU MARCHÉ";"45.5";"7"',
        '"202400000003";"2";"10"',
        '"202400000004";"2";"10";"2024";"07:30";"1";"75";"75056";"2";"1";"1";"3";"RUE A; RUE B";"";"";"x";"y"',
        '"202400000005";"3";"11";"2024";"";"1";"";"";"";"";"";"";"";"48.1";"2.2";',
        '"";"3";"11";"2024";"08:00";"1";"01";"01001";"1";"1";"9";"1";"";"0";"0"',
    ],
    "caract-2024-b.csv": [
        '"Num_Acc";"jour";"mois";"an";"hrmn";"lum";"dep";"com";"agg";"int";"atm";"col";"adr";"lat";"long"',
        '"202400000001";"7";"5";"2024";"16:59";"1";"30";"30608";"1";"1";"1";"7";"154 PLACE DES PEUPLIERS";"49,3706";"0,5747"',
    ],
    "usagers-2024-a.csv": [
        '"Num_Acc";"id_usager";"id_vehicule";"num_veh";"place";"catu";"grav";"sexe";"an_nais";"trajet";"secu1";"secu2";"secu3";"locp";"actp";"etatp"',
        '"202400000001";"5 150 015";"5 150 012";"C01";"8";"2";"4";"1";"1986";"4";"8";"8";"-1";"-1";" -1";"-1"',
        '"202400000001";"5 150 016";"5 150 012";"C01";"1";"1";"2"',
        '"202400000002";"5 150 017";;"A01";"1";"1";"1.0";"2";"1990";"0";"1";"-1";"-1";"-1";"A";"-1";"9";"9"',
    ],
    "lieux-2024-a.csv": [
        '"Num_Acc";"catr";"voie";"v1";"v2";"circ";"nbv";"vosp";"prof";"pr";"pr1";"plan";"lartpc";"larrout";"surf";"infra";"situ";"vma"',
        '"202400000001";"1";;"2";;"1";"1";"0";"1";"(1)";"(1)";"1";;"13,7";"1";"0";"1";"80"',
    ],
    "vehicules-2024-a.csv": [
        '"Num_Acc";"id_vehicule";"num_veh";"senc";"catv";"obs";"obsm";"choc";"manv";"motor";"occutc"',
        '"202400000001";"5 150 001";"A01";"2";"7";"1";"2";"3";"14";"3";',
    ],
}

_INT = re.compile(r"-?[0-9]+")
_FLOAT = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


def _lines_df(spark):
    rows, line_id = [], 0
    for name, lines in FILES.items():
        for no, text in enumerate(lines, start=1):
            rows.append((line_id, name, no, text))
            line_id += 1
    return spark.createDataFrame(rows, CSV_LINES_SCHEMA)


def _expected(spec):
    out = []
    for name, lines in FILES.items():
        if not name.startswith(spec.file_prefix):
            continue
        for text in lines[1:]:
            fields = next(csv.reader([text], delimiter=";", quotechar='"'))
            fields = [f if f != "" else None for f in fields]
            fields = (fields + [None] * len(spec.columns))[: len(spec.columns)]
            row = []
            for f, v in zip(spec.schema.fields, fields):
                t = f.dataType.simpleString()
                if v is None:
                    row.append(None)
                elif t == "int":
                    row.append(int(v) if _INT.fullmatch(v) else None)
                elif t == "float":
                    row.append(round(float(v), 4) if _FLOAT.fullmatch(v) else None)
                else:
                    row.append(v)
            out.append(tuple(row))
    return out


def _rounded(rows):
    return [tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in rows]


@pytest.mark.parametrize("name", TABLE_ORDER)
def test_parse_matches_plain_parser(spark, name):
    spec = SPECS[name]
    got = _rounded([tuple(r) for r in parse_delimited_lines(_lines_df(spark), spec).collect()])
    assert Counter(got) == Counter(_expected(spec))


def test_bad_fields_become_null_and_rows_stay(spark):
    rows = {r["Num_Acc"]: r for r in parse_delimited_lines(_lines_df(spark), ACCIDENTS).collect()}
    assert rows["202400000002"]["jour"] is None and rows["202400000002"]["mois"] == 10
    assert rows["202400000001"]["lat"] is None
    assert rows["202400000002"]["adr"] == "AVENUE DU MARCHÉ"
    assert rows["202400000004"]["adr"] == "RUE A; RUE B"
    assert rows["202400000003"]["an"] is None
    persons = parse_delimited_lines(_lines_df(spark), PERSONS).collect()
    assert len(persons) == 3
    assert {r["actp"] for r in persons} == {" -1", None, "A"}


def test_row_counts_are_lines_minus_headers(spark):
    counts = dict(tuple(r) for r in typed_row_counts(parse_all_kinds(_lines_df(spark))).collect())
    assert counts == {"accidents": 7, "places": 1, "vehicles": 1, "persons": 3}


def test_files_on_storage_parse_like_lines(spark, scratch):
    for name, lines in FILES.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    for spec in (ACCIDENTS, PERSONS):
        paths = [os.path.join(scratch, n) for n in FILES if n.startswith(spec.file_prefix)]
        from_files = _rounded([tuple(r) for r in read_delimited_files(spark, paths, spec).collect()])
        from_lines = _rounded([tuple(r) for r in parse_delimited_lines(_lines_df(spark), spec).collect()])
        assert Counter(from_files) == Counter(from_lines)


def test_field_loss_audit(spark):
    got = {(t, c): (p, lost) for t, c, p, lost in field_loss_audit(_lines_df(spark)).collect()}
    assert len(got) == 39
    assert got[("accidents", "lat")] == (5, 2)
    assert got[("accidents", "jour")] == (7, 1)
    assert got[("persons", "grav")] == (3, 1)
    assert got[("persons", "etatp")] == (2, 0)
    assert got[("places", "vma")] == (1, 0)
    assert all(0 <= lost <= p for p, lost in got.values())


def test_quotes_and_backslashes_inside_fields(spark, scratch):
    """The addresses are made up for the test."""
    head = ";".join(['"x"'] * 15)
    begin = '"202300000001";"1";"2";"2023";"07:30";"1";"75";"001";"1";"1";"1";"1";'
    addresses = {r'"RUE A\"': "RUE A" + chr(92), '"RUE ""C; D"""': 'RUE "C; D"', '"RUE ""C"""': 'RUE "C"'}
    texts = [head, *[f'{begin}{a};"45.5";"2.5"' for a in addresses], "", begin]
    lines = spark.createDataFrame([(i, "caract-1.csv", i, t) for i, t in enumerate(texts, 1)], "line_id long, file_name string, line_no int, line string")
    with open(os.path.join(scratch, "caract-1.csv"), "w", encoding="utf-8") as file:
        file.write("\n".join(texts) + "\n")
    for rows in (parse_delimited_lines(lines, ACCIDENTS), read_delimited_files(spark, scratch, ACCIDENTS)):
        got = [(r.adr, r.lat, r.long) for r in rows.collect()]
        assert got == [(a, 45.5, 2.5) for a in addresses.values()] + [(None, None, None)] * 2


def test_delivered_files_give_the_same_layers_as_lines(spark, sf0001, scratch):
    lines = read_lines(spark, sf0001)
    files = os.path.join(scratch, "files")
    os.mkdir(files)
    rows = {}
    for r in lines.orderBy("file_name", "line_no").collect():
        rows.setdefault(r.file_name, []).append(r.line)
    for name, texts in rows.items():
        with open(os.path.join(files, name), "w", encoding="utf-8", newline="") as file:
            file.writelines(t + "\n" for t in texts)
    got = {(r.layer, r.dataset): r.rows for r in layers.delivered_files_to_gold(spark, files, f"{scratch}/s1", f"{scratch}/g1").collect()}
    want = {(r.layer, r.dataset): r.rows for r in layers.lines_to_gold(lines, f"{scratch}/s2", f"{scratch}/g2").collect()}
    assert {k: v for k, v in got.items() if k[0] != "raw"} == want
    assert sum(v for k, v in got.items() if k[0] == "raw") == lines.where("line_no > 1").count()


def test_only_the_first_line_is_a_header(spark, scratch):
    """A delivery that repeats its header, and one that starts with an empty line; made up for the test."""
    files = {"lieux-a.csv": ['"Num_Acc";"catr"', '"1";"3"', '"Num_Acc";"catr"', "", '"Num_Acc";"catr"'], "lieux-b.csv": ["", '"2";"4"', "", ""], "lieux-c.csv": []}
    for name, texts in files.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as file:
            file.writelines(t + "\n" for t in texts)
    got = Counter((r.Num_Acc, r.catr) for r in read_delimited_files(spark, scratch, SPECS["places"]).collect())
    assert got == {("1", 3): 1, ("Num_Acc", None): 2, (None, None): 3, ("2", 4): 1}
