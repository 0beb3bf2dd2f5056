"""Hand-worked ancestor report over eight groups and a small tree (made-up names and ids)."""

import pytest
from pyspark.sql import functions as F

from orthoplex.operators.taxonomy import LineageTooDeep, ancestor_closure, clean_taxonomy, taxon_lineage
from orthoplex.plans import ancestors as anc
from orthoplex.schemas import CLADE_PANELS_SCHEMA, DEFAULT_PANELS, GROUP_LINES_SCHEMA, TAXONOMY_SCHEMA
from orthoplex.sources.groups import group_line_problems, read_groups

CLADES = [
    (1, 1, "root"), (10239, 1, "Viruses"), (2759, 1, "Eukaryota"),
    (33090, 2759, "Viridiplantae"), (33154, 2759, "Opisthokonta"),
    (4751, 33154, "Fungi"), (33208, 33154, "Metazoa"),
    (10226, 33208, "Placozoa"), (6040, 33208, "Porifera"), (6072, 33208, "Eumetazoa"),
    (6073, 6072, "Cnidaria"), (10197, 6072, "Ctenophora"), (33213, 6072, "Bilateria"),
    (33511, 33213, "Deuterostomia"), (33317, 33213, "Protostomia"),
    (1206794, 33317, "Ecdysozoa"), (1206795, 33317, "Lophotrochozoa"),
]


def _leaf_parent(k):
    for bound, parent in [(4, 33511), (8, 1206794), (11, 1206795), (13, 6073), (15, 10197),
                          (17, 6040), (18, 10226), (22, 4751), (24, 33090)]:
        if k < bound:
            return parent
    return 10239


def taxonomy_rows(spark, extra=()):
    rows = [(t, p, "clade", n) for t, p, n in CLADES]
    rows += [(90 + k, _leaf_parent(k), "species", f"NATION_{k}") for k in range(25)]
    return spark.createDataFrame(rows + list(extra), TAXONOMY_SCHEMA)


def panels(spark):
    rows = [(a, i, c) for a, clades in DEFAULT_PANELS.items() for i, c in enumerate(clades)]
    return spark.createDataFrame(rows, CLADE_PANELS_SCHEMA)


GROUP_TEXT = [
    "G1: 90|a 90|b",
    "G2: 90|a 90|b 91|a 94|a",
    "G3: 90|a 101|a",
    "G4: 90|a 105|a",
    "G5: 90|a 90|b 90|c 108|a",
    "G6: 33511|a 90|a",
    "G7: 90|a 114|a",
    "G8: 90|a 777|a",
]


def lines(spark, text=GROUP_TEXT):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(text)], GROUP_LINES_SCHEMA)


@pytest.fixture(scope="module")
def closure(spark):
    return ancestor_closure(clean_taxonomy(taxonomy_rows(spark)).nodes)


def _report(spark, closure, threshold=None, text=GROUP_TEXT):
    inputs = anc.prepare(lines(spark, text), taxonomy_rows(spark), panels(spark), threshold, closure)
    return {r["group_id"]: r for r in anc.ancestor_report(inputs).collect()}


def test_ancestors_and_sizes(spark, closure):
    rep = _report(spark, closure)
    got = {g: (r["ancestor_id"], r["n_taxa"], r["n_sequences"], r["status"]) for g, r in rep.items()}
    assert got == {
        "G1:": (90, 1, 2, "ok"),
        "G2:": (33213, 3, 4, "ok"),
        "G3:": (6072, 2, 2, "ok"),
        "G4:": (33208, 2, 2, "ok"),
        "G5:": (33154, 2, 4, "ok"),
        "G6:": (33511, 2, 2, "ok"),
        "G7:": (1, 2, 2, "ok"),
        "G8:": (None, 2, 2, "unknown_taxon"),
    }


def test_panels_count_taxa(spark, closure):
    rep = _report(spark, closure)
    counts = {g: [p["n_taxa_under"] for p in r["panel"]] for g, r in rep.items() if r["panel"]}
    assert counts == {
        "G2:": [2, 1, 0],
        "G3:": [1, 1, 0, 0, 1, 0],
        "G4:": [0, 1, 1, 1, 0, 0, 0, 0],
        "G5:": [1, 1, 0, 0, 1, 1, 0, 0, 0, 0],
    }


def test_outlier_filter(spark, closure):
    rep3 = _report(spark, closure, threshold=3)
    r = rep3["G5:"]
    assert (r["ancestor_id"], r["n_taxa"], r["n_sequences"], list(r["panel"])) == (90, 1, 3, [])
    assert (rep3["G3:"]["n_taxa"], rep3["G3:"]["ancestor_id"]) == (2, 6072)
    rep4 = _report(spark, closure, threshold=4)
    assert (rep4["G5:"]["ancestor_id"], rep4["G5:"]["n_taxa"]) == (33154, 2)


def test_report_lines(spark, closure):
    inputs = anc.prepare(lines(spark), taxonomy_rows(spark), panels(spark), None, closure)
    got = {r["group_id"]: r["line"] for r in anc.report_lines(anc.ancestor_report(inputs)).collect()}
    assert got["G1:"] == "G1:\t90\tNATION_0\t1\t90\t2"
    assert got["G2:"] == (
        "G2:\t33213\tBilateria\t3\tDeuterostomia\t2\tEcdysozoa\t1\tLophotrochozoa\t\t90\t2\t91\t1\t94\t1\tSum: 4"
    )


def test_empty_malformed_and_unknown_groups(spark, closure):
    text = ["E1:", "E2: junk 90| NA", "E3: 777|a 778|b", "  ", "E4:\tsp90|x\t\t90|y  "]
    rep = _report(spark, closure, text=text)
    assert (rep["E1:"]["status"], rep["E1:"]["n_taxa"], rep["E1:"]["n_sequences"]) == ("empty", 0, 0)
    assert (rep["E2:"]["status"], rep["E2:"]["n_taxa"]) == ("empty", 0)
    assert (rep["E3:"]["status"], rep["E3:"]["ancestor_id"]) == ("unknown_taxon", None)
    assert (rep["E4:"]["ancestor_id"], rep["E4:"]["n_sequences"]) == (90, 2)
    assert len(rep) == 4


def test_repeated_labels_are_set_aside(spark):
    df = lines(spark, ["R: 90|a", "S: 91|a", "R: 92|a"])
    assert [r["group_id"] for r in read_groups(df).collect()] == ["S:"]
    problems = {(r["line_no"], r["problem"]) for r in group_line_problems(df).collect()}
    assert problems == {(1, "repeated_label"), (3, "repeated_label")}


def test_member_taxa(spark, closure):
    from orthoplex.operators.groups import group_members

    groups = read_groups(lines(spark, ["M: junk 90| sp90|x 0091|y"]))
    taxa = [r["taxon_id"] for r in group_members(groups).orderBy("pos").collect()]
    assert taxa == [None, None, 90, 91]


def test_conflicting_taxonomy_ids_are_dropped(spark):
    rows = taxonomy_rows(spark, extra=[(95, 33511, "species", "NATION_5 again"), (96, 1206794, "species", "NATION_6")])
    clean = clean_taxonomy(rows)
    assert [r["tax_id"] for r in clean.conflicts.collect()] == [95]
    assert clean.nodes.where(F.col("tax_id") == 96).count() == 1
    assert clean.nodes.where(F.col("tax_id") == 95).count() == 0


def test_cycle_in_use_fails(spark):
    rows = taxonomy_rows(spark, extra=[(500, 501, "clade", "x"), (501, 500, "clade", "y"), (502, 500, "species", "z")])
    nodes = clean_taxonomy(rows).nodes
    closure = ancestor_closure(nodes)
    assert {r["tax_id"] for r in closure.cyclic.collect()} == {500, 501}
    taxa = spark.createDataFrame([(502,)], "taxon_id bigint")
    with pytest.raises(LineageTooDeep):
        taxon_lineage(taxa, nodes, closure)
