"""Text inputs: fields come back exactly, and jobs give the same rows as from tables. All ids and names are made up."""

import os

from orthoplex.plans import ancestors as anc
from orthoplex.plans.tables import load_clade_panels
from orthoplex.plans.pair_jobs import run_pair_inference
from orthoplex.plans.text_jobs import ancestor_report_from_text, infer_pairs_from_text
from orthoplex.schemas import GROUP_LINES_SCHEMA, TAXONOMY_SCHEMA, Cutoffs
from orthoplex.sources.hits import invalid_hits, read_hits_text
from orthoplex.sources.taxonomy import read_taxonomy_csv

from helpers import bag, hits_df
from test_golden_pairs import GOLDEN_HITS


def _file(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_hit_fields_come_back_exactly(spark, scratch):
    text = (
        '#10|a\\tb\t9| "é" \t10\t9\t1.0E-5\t-50\t80\t90\n'
        "10|c\\\\t\\\\\\n\t9|\\N\t10\t9\t5\t-6\t\\N\t50.5\n"
        "\\N\t9|b\t10\t9\tx\t-6\t80\t90\n"
        "\n"
    )
    rows = read_hits_text(spark, _file(scratch, "hits.tsv", text))
    got = [tuple(r)[:8] for r in rows.collect()]
    assert got == [
        ("#10|a\tb", '9| "é" ', 10, 9, 1.0e-5, -50, 80.0, 90.0),
        ("10|c\\t\\\n", "9|\\N", 10, 9, 5.0, -6, None, 50.5),
        (None, "9|b", 10, 9, None, -6, 80.0, 90.0),
        ("", None, None, None, None, None, None, None),
    ]
    assert [r["reason"] for r in invalid_hits(rows).collect()] == ["taxon_mismatch", "null_query_id", "null_subject_id"]


def test_pairs_from_text_equal_pairs_from_a_table(spark, scratch):
    path = _file(scratch, "hits.tsv", "\n".join("\t".join(line.split()) for line in GOLDEN_HITS.strip().splitlines()))
    cutoffs = Cutoffs(max_evalue_exp=-20, min_percent_match=60)
    want = run_pair_inference(spark, hits_df(spark, GOLDEN_HITS), f"{scratch}/job", cutoffs=cutoffs)
    assert bag(infer_pairs_from_text(spark, path, cutoffs).collect()) == bag(want.collect())


def test_taxonomy_text_and_report(spark, scratch, data_root):
    rows = [
        (1, 1, "no rank", "root"),
        (5, 1, "clade", ' A, "b"\r\nc '),
        (6, 5, "species", ""),
        (7, 5, "species", None),
        (8, None, None, "é"),
        (9, 5, "species", "one"),
        (9, 5, "species", "two"),
    ]
    text = (
        "tax_id,parent_id,rank,tax_name\n"
        '1,1,no rank,root\n5,1,"clade"," A, ""b""\r\nc "\n6,5,species,""\n7,5,species,\n8,,,é\n9,5,species,one\n9,5,species,two\n'
    )
    path = _file(scratch, "taxonomy.csv", text)
    assert [tuple(r) for r in read_taxonomy_csv(spark, path).collect()] == rows

    lines = ["G1: 6|a 7|b 6|c", "", "G2: 9|x", "G3: 6|a", "G3: 7|a", "G4:"]
    panels = load_clade_panels(spark, os.path.join(data_root, "sf0.001"))
    inputs = anc.prepare(
        spark.createDataFrame(list(enumerate(lines)), GROUP_LINES_SCHEMA),
        spark.createDataFrame(rows, TAXONOMY_SCHEMA),
        panels,
    )
    got = ancestor_report_from_text(spark, path, _file(scratch, "groups.txt", "\n".join(lines)), panels).collect()
    assert bag(got) == bag(anc.ancestor_report(inputs).collect())
    assert {r["group_id"]: (r["ancestor_id"], r["status"]) for r in got} == {
        "G1:": (5, "ok"),
        "G2:": (9, "unknown_taxon"),
        "G4:": (None, "empty"),
    }
