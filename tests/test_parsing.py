"""Tests for parsing raw JSON and XML. The malformed inputs are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from taxonloom.functions import text
from taxonloom.operators.crossref import with_study
from taxonloom.operators.runs import PROTOCOL, with_protocols
from taxonloom.operators.taxonomy import lineage_rows, parse_lineages, with_taxonomies
from taxonloom.sources.sample_lines import (
    parse_sample_lines,
    read_sample_lines,
    build_quarantine_rows,
)
from tests.builders import day, line, sample
from tests.comparing import collect_by_key

VALID_LINE = '{"accession": "S1", "taxId": 1}'

LINE_OUTCOMES = {
    VALID_LINE: "accepted",
    f"  {VALID_LINE}\t": "accepted",
    '{"accession": "", "taxId": -5, "experiments": null, "extra": [{}]}': "accepted",
    '{"accession": "S1", "taxId": "007"}': "accepted",
    '{"accession": "S1", "taxId": 9223372036854775807}': "accepted",
    '{"accession": "S1", "taxId": 1, "origin": {}, "line_part": [1]}': "accepted",
    '{"accession": "S1", "taxId": 9223372036854775808}': "no_tax_id",
    '{"accession": "S1", "taxId": "1234567890123456789"}': "no_tax_id",
    '{"accession": "S1", "taxId": "-5"}': "no_tax_id",
    '{"accession": "S1", "taxId": "5\\n"}': "no_tax_id",
    '{"accession": "S1", "taxId": 5.0}': "no_tax_id",
    '{"accession": "S1", "taxId": true}': "no_tax_id",
    '{"accession": "S1", "taxId": [5]}': "no_tax_id",
    '{"accession": "S1", "taxid": 5}': "no_tax_id",
    '{"accession": null, "taxId": 5}': "no_accession",
    "{}": "no_accession",
    None: "malformed",
    "": "malformed",
    "  ": "malformed",
    "null": "malformed",
    f"[{VALID_LINE}]": "malformed",
    VALID_LINE[:-1]: "malformed",
    VALID_LINE + " x": "malformed",
    VALID_LINE + VALID_LINE: "malformed",
    f"{VALID_LINE},{VALID_LINE}": "malformed",
    VALID_LINE + "]}": "malformed",
    VALID_LINE.replace('"', "'"): "malformed",
    '{"accession": "S1", "taxId": 1, "characteristics": []}': "malformed",
    '{"accession": "S1", "taxId": 1, "characteristics": {"sex": "F"}}': "malformed",
    '{"accession": "S1", "taxId": 1, "experiments": {}}': "malformed",
    '{"accession": "S1", "taxId": 1, "analyses": [1]}': "malformed",
}


def test_each_line_gets_first_matching_outcome(frame):
    lines = frame(
        "sample_lines", [line(raw, line_id=i) for i, raw in enumerate(LINE_OUTCOMES)]
    )
    parsed = collect_by_key(
        parse_sample_lines(lines).select("line_id", "outcome"), "line_id"
    )
    assert {
        raw: parsed[i].outcome for i, raw in enumerate(LINE_OUTCOMES)
    } == LINE_OUTCOMES


def test_attribute_names_preserve_case_and_order(frame):
    attributes = {
        "sex": [{"text": "a", "ontologyTerms": ["t"]}],
        "Sex": [],
        "age": None,
    }
    raw = json.dumps({"accession": "S1", "taxId": 1, "characteristics": attributes})
    parsed = parse_sample_lines(frame("sample_lines", [line(raw)]))
    names, terms = parsed.selectExpr(
        "map_keys(characteristics)", "characteristics.sex[0].ontology_terms"
    ).first()
    assert (names, terms) == (["sex", "Sex", "age"], ["t"])


@pytest.mark.parametrize(
    ("line_format", "content"),
    [
        ("bare", VALID_LINE),
        ("enveloped", json.dumps({"line_id": 7, "line": VALID_LINE})),
    ],
)
def test_quarantine_preserves_raw_text_of_rejected_lines(
    spark, tmp_path, line_format, content
):
    (tmp_path / "part.jsonl").write_text(content + '\n{"cut off\n')
    parsed = parse_sample_lines(read_sample_lines(spark, str(tmp_path), line_format))
    assert parsed.count() == 2
    assert [
        (row.reason, row.payload) for row in build_quarantine_rows(parsed).collect()
    ] == [("malformed", '{"cut off')]


def test_text_conversions_return_null_for_invalid_input(frame):
    def convert_values(convert, *values):
        df = frame("value STRING", [(value,) for value in values]).select(
            convert("value")
        )
        return [row[0] for row in df.collect()]

    numbers = convert_values(
        text.whole_number, "012", " 1", "1\n", "١", "1e3", "9" * 19
    )
    assert numbers == [12] + [None] * 5
    dates = convert_values(
        text.iso_date, "2024-02-29", "2023-02-29", "2024-2-9", "2024", "0000-01-01"
    )
    assert dates == [date(2024, 2, 29)] + [None] * 4
    timestamps = ("2024-09-28T14:30:00Z", "2024-01-01T24:00:00Z", "2024-01-01 00:00:00")
    round_trip = convert_values(
        lambda name: text.format_iso_timestamp(text.parse_iso_timestamp(name)),
        *timestamps,
    )
    assert round_trip == [timestamps[0], None, None]


def test_utc_date_ignores_session_time_zone(frame):
    end_of_day_df = frame("moment TIMESTAMP", [(day(0.99),)])
    assert end_of_day_df.select(text.utc_date("moment")).first()[0] == date(2024, 1, 1)


def test_sql_literals_escape_quotes_and_backslashes(spark):
    value = "it's a \\ back'slash"
    assert (
        spark.range(1).select(F.expr(text.to_sql_literals(value))).first()[0] == value
    )


LINEAGE_OUTCOMES = {
    "<R><taxon><lineage/></taxon></R>": "ok",
    '<?xml version="1.0"?>\n<!-- a --><R a=">"><taxon><lineage> </lineage></taxon></R >\n': "ok",
    "<taxon><taxon><lineage/></taxon></taxon>": "ok",
    '\ufeff<?xml version="1.0"?><R><taxon><lineage/></taxon></R>': "ok",
    "<R damaged='no'><TAXON/><_damaged>no</_damaged><taxon><lineage/></taxon></R>": "ok",
    "<R><R></R><taxon><lineage/></taxon></R><!-- </R> -->": "ok",
    "<R><TAXON><LINEAGE/></TAXON></R>": "no_lineage",
    "<R><taxon><lineage/></taxon></R><R><taxon><lineage/></taxon></R>": "unreadable",
    "<R/><R></R>": "unreadable",
    "<R></_root></R>": "unreadable",
    "<R><taxon><lineage/></Taxon></R>": "unreadable",
    "<1><taxon><lineage/></taxon></1>": "unreadable",
    "<R/>": "no_lineage",
    "<R><taxon/><taxon><lineage/></taxon></R>": "no_lineage",
    "<R><taxon><children><taxon><lineage/></taxon></children></taxon></R>": "no_lineage",
    "<!DOCTYPE html><html><body>busy</body></html>": "no_lineage",
    "<R><taxon><lineage/></taxon>": "unreadable",
    "<R><taxon><lineage/></taxon></R>x": "unreadable",
    "<R><taxon><lineage/></taxon><a></b></R>": "unreadable",
    "<R><taxon a='&nbsp;'><lineage/></taxon></R>": "unreadable",
    "": "unreadable",
    None: "unreadable",
}


def test_lineage_outcomes(frame):
    parsed = collect_by_key(
        parse_lineages(frame("taxon_xml", list(enumerate(LINEAGE_OUTCOMES)))), "tax_id"
    )
    outcomes = {
        xml: parsed[i].lineage_outcome for i, xml in enumerate(LINEAGE_OUTCOMES)
    }
    assert outcomes == LINEAGE_OUTCOMES


def test_duplicate_rank_takes_all_fields_from_last_ancestor(frame):
    xml = """<R><taxon rank="species" scientificName="Own name"><lineage>
        <taxon rank="genus" scientificName="Near" commonName="near ones" taxId="1"/>
        <taxon RANK="order" scientificName=" A &amp; B " commonName=' Rank="x">' TAXID="5"/>
        <Taxon rank="family" scientificName="Wrong case"/>
        <taxon rank="genus" scientificName="Far" taxId=""/>
    </lineage><lineage><taxon rank="family" scientificName="Ignored"/></lineage></taxon></R>"""
    lineages = parse_lineages(frame("taxon_xml", [(9, xml)]))
    assert sorted(lineage_rows(lineages).collect()) == [
        (9, 0, "genus", "Near", "near ones", "1"),
        (9, 1, None, " A & B ", ' Rank="x">', None),
        (9, 2, "genus", "Far", None, ""),
    ]
    assert with_taxonomies(
        lineages, ["family", "genus", "species"]
    ).first().taxonomies == [
        ("family", "Other", "Other", None),
        ("genus", "Far", "Other", None),
        ("species", "Other", "Other", None),
    ]


def test_protocols_distinguish_empty_from_absent(frame):
    def build_xml(*protocols):
        tag = "LIBRARY_CONSTRUCTION_PROTOCOL"
        inner = "".join(f"<{tag}>{protocol}</{tag}>" for protocol in protocols)
        design = f"<DESIGN><LIBRARY_DESCRIPTOR>{inner}</LIBRARY_DESCRIPTOR></DESIGN>"
        return f"<R><EXPERIMENT>{design}</EXPERIMENT></R>"

    expected_kit = ("kit", "found")
    cases = {
        "padded": (build_xml(" a &lt; b\n"), " a < b\n", "found"),
        "blank": (build_xml(" "), " ", "found"),
        "empty first": (build_xml("", "second"), None, "empty"),
        "absent": (build_xml(), "Not specified", "absent"),
        "doubled": (build_xml("kit") * 2, "Not specified", "unreadable"),
        "other case": (
            build_xml("wrong").lower()[:-4] + build_xml("kit")[3:-2] + "r>",
            *expected_kit,
        ),
        "markup as text": (
            build_xml("<![CDATA[<design>]]> design"),
            "<design> design",
            "found",
        ),
        "long": (build_xml("kit", *["more"] * 20_000), *expected_kit),
        "cut off": (build_xml("kit")[:-2], "Not specified", "unreadable"),
    }
    record_xml = frame("record_xml", [(name, case[0]) for name, case in cases.items()])
    runs = frame(
        "experiment_accession STRING", [(name,) for name in [*cases, "unknown", None]]
    )
    actual = collect_by_key(with_protocols(runs, record_xml), "experiment_accession")
    assert {
        name: (row[PROTOCOL], row.protocol_outcome) for name, row in actual.items()
    } == {
        **{name: case[1:] for name, case in cases.items()},
        "unknown": ("Not specified", "unreadable"),
        None: ("Not specified", "unreadable"),
    }


def test_study_requires_well_formed_xml_and_exact_tag_names(frame):
    inner = (
        "<STUDY_REF><IDENTIFIERS><PRIMARY_ID>ST1</PRIMARY_ID></IDENTIFIERS></STUDY_REF>"
    )
    valid_xml = f"<R><ASSEMBLY>{inner}</ASSEMBLY></R>"
    cases = [
        ("good", valid_xml),
        ("doubled", valid_xml * 2),
        ("lower", valid_xml.replace("ASSEMBLY", "assembly")),
    ]
    record_xml = frame("record_xml", cases)
    studies = dict(with_study(record_xml.select("accession"), record_xml).collect())
    assert studies == {"good": "ST1", "doubled": None, "lower": None}
