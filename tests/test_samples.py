"""Tests for sample role assignment, attribute flattening, name lookups and host resolution."""

import json
import random

from taxonloom.functions.attributes import joined_units
from taxonloom.operators import hosts, names, samples
from taxonloom.vocabulary import Checklists
from tests.builders import (
    HOST_CHECKLIST,
    METAGENOME_CHECKLIST,
    metagenome,
    runs,
    sample,
    symbiont,
)
from tests.comparing import collect_by_key


def test_assigns_roles_from_first_checklist_and_symbiont_flag(frame):
    cases = [
        (sample("plain"), "specimen"),
        (sample("flagged", symbiont="Y"), "symbiont"),
        (sample("lower case flag", symbiont="y"), "specimen"),
        (sample("second flag", symbiont=[{"text": "N"}, {"text": "Y"}]), "specimen"),
        (sample("no flags", symbiont=[]), "specimen"),
        (sample("flag without text", symbiont=[{}]), "error"),
        (
            sample("flagged metagenome", checklist=METAGENOME_CHECKLIST, symbiont="Y"),
            "metagenome",
        ),
        (sample("padded checklist", checklist=HOST_CHECKLIST + " "), "error"),
        (sample("no attributes", characteristics=None), "error"),
        (sample("no taxon", None), "rejected"),
        (sample(None), "rejected"),
    ]
    classified_df = samples.assign_roles(frame("samples", [row for row, _ in cases]))
    roles = {
        row.accession: role
        for role, role_df in samples.split_by_role(classified_df).items()
        for row in role_df.collect()
    }
    assert roles == {row["accession"]: role for row, role in cases}
    assert dict(samples.checklist_error_rows(classified_df).collect()) == {
        "flag without text": "Wasn't found",
        "padded checklist": HOST_CHECKLIST + " ",
        "no attributes": "Wasn't found",
    }


def test_checklists_are_configurable_and_host_takes_precedence(frame):
    rows = [sample(name, checklist=name) for name in ("both", "bin", HOST_CHECKLIST)]
    checklists = Checklists(host=("both",), metagenome=("both", "bin"))
    classified_df = samples.assign_roles(frame("samples", rows), checklists)
    roles = dict(classified_df.select("accession", "role").collect())
    assert roles == {"both": "specimen", "bin": "metagenome", HOST_CHECKLIST: "error"}


def test_flattens_attributes_into_unaligned_lists(frame):
    attributes = {
        "full": [
            {"text": "a", "unit": "m", "ontology_terms": ["o1", "o2"]},
            {"text": " a"},
        ],
        "gap": [{"text": "a"}, {"unit": "m", "ontology_terms": [None, "o2"]}],
        "marks": [{"text": "?"}, {"text": ""}],
        "empty": [],
        "null": None,
    }
    archive_df = frame("sample_archive", [sample("S1", characteristics=attributes)])
    assert sorted(samples.attribute_rows(archive_df).drop("accession").collect()) == [
        ("empty", "", "", ""),
        ("full", "a,  a", "m", "o1"),
        ("gap", None, "m", ""),
        ("marks", "?, ", "", ""),
    ]


def test_enrich_members_uses_ontology_terms_or_optionally_units(frame):
    organism = [{"text": "Alpha one", "unit": "u", "ontology_terms": ["term"]}]
    row = sample("S1", organism=organism, experiments=runs("R1"), assemblies=[{}])
    classified_df = samples.classify(frame("samples", [row]))
    lookups_df = frame("name_lookups", [])
    member = samples.enrich_members(classified_df, lookups_df).first()
    assert (member.ontology_term, member.tracking_status) == (
        "term",
        "Raw Data - Submitted",
    )
    assert (
        samples.enrich_members(classified_df, lookups_df, joined_units)
        .first()
        .ontology_term
        == "u"
    )


def test_common_name_uses_first_match_only(frame):
    cases = {
        "named": ('[{"commonName": "wren"}, {"commonName": "other"}]', "wren"),
        "null name": ('[{"commonName": null}]', None),
        "second match": ('[{}, {"commonName": "other"}]', "Not specified"),
        "no results": ("No results.", "Not specified"),
        "object": ('{"commonName": "other"}', "Not specified"),
        "": ('[{"commonName": "other"}]', None),
    }
    lookups_df = frame(
        "name_lookups", [(name, body, None) for name, (body, _) in cases.items()]
    )
    organisms_df = frame(
        "organism STRING", [(name,) for name in [*cases, "unlisted", None]]
    )
    assert dict(names.with_common_name(organisms_df, lookups_df).collect()) == {
        **{name: expected for name, (_, expected) in cases.items()},
        "unlisted": "Not specified",
        None: None,
    }


def test_present_portal_fields_override_defaults_even_when_null(frame):
    keys = ("commonName", "commonNameSource", "show_tolqc", "nbnatlas")
    keys += ("annotation", "genome_notes", "goat_info")
    bodies = {
        "absent": {},
        "no object": [1],
        "null": dict.fromkeys(keys),
        "wrong types": dict.fromkeys(keys, 1),
        "given": dict(
            zip(keys, ("wren", "list", True, "N1", [{"a": 1}], [2, 3], {"b": "c"}))
        ),
    }
    match_body = '[{"commonName": "own"}]'
    lookups_df = frame(
        "name_lookups",
        [(name, match_body, json.dumps(b)) for name, b in bodies.items()],
    )
    species_df = frame("organism STRING", [(name,) for name in bodies])
    columns = ("common_name", "common_name_source", *keys[2:])
    enriched_df = names.with_portal_fields(species_df, lookups_df).select(
        "organism", *columns
    )
    assert {row[0]: row[1:] for row in enriched_df.collect()} == {
        "absent": ("own", "NCBI_taxon", False, None, None, "[]", "{}"),
        "no object": ("own", "NCBI_taxon", False, None, None, "[]", "{}"),
        "null": (None, None, None, None, None, "[]", None),
        "wrong types": (None, None, None, None, None, "[]", "1"),
        "given": ("wren", "list", True, "N1", '[{"a":1}]', "[2,3]", '{"b":"c"}'),
    }


def test_symbiont_host_taxon_comes_from_directly_linked_sample(frame):
    archive = [metagenome("M", "H", 5), sample("H", 6), sample("no taxon", None)]
    archive.append(sample("forbidden", 7, http_status=403))
    links = ["M", "m", "no taxon", "forbidden", None]
    classified_df = samples.assign_roles(
        frame("samples", [symbiont("Y", link) for link in links])
    )
    host_index_df = hosts.build_symbiont_host_index(frame("sample_archive", archive))
    rows_by_link = collect_by_key(
        hosts.look_up_hosts(classified_df, host_index_df), "link"
    )
    assert [
        (rows_by_link[link].host_outcome, rows_by_link[link].host_tax_id)
        for link in links
    ] == [
        ("resolved", 5),
        *[("host_not_found", None)] * 3,
        ("missing_link", None),
    ]


def test_metagenome_hosts_match_recursive_traversal(frame):
    rng = random.Random(3)
    ids = [f"N{i}" for i in range(400)]
    nodes = {
        node: (
            rng.choice(
                [METAGENOME_CHECKLIST] * 20 + [HOST_CHECKLIST, HOST_CHECKLIST, None]
            ),
            rng.choice([*ids, *[None, "unknown"] * 8]),
            rng.choice([1, 2, 3, None]),
        )
        for node in ids
    }
    nodes |= {f"L{i}": (METAGENOME_CHECKLIST, f"L{i + 1}", 8) for i in range(150)} | {
        "L150": (HOST_CHECKLIST, "L0", 9)
    }
    nodes |= {
        "self": (METAGENOME_CHECKLIST, "self", 8),
        "to cycle": (METAGENOME_CHECKLIST, "self", 8),
    }

    def resolve_host(link, visited=()):
        if link not in nodes:
            return (
                ("missing_link" if link is None else "host_not_found"),
                None,
                None,
                None,
            )
        checklist, parent, tax_id = nodes[link]
        if link in visited or checklist is None:
            return (
                ("cycle" if checklist else "ancestor_without_checklist"),
                None,
                None,
                None,
            )
        if checklist == HOST_CHECKLIST:
            return (
                ("resolved", link, tax_id, len(visited) + 1)
                if tax_id
                else resolve_host("unknown")
            )
        return resolve_host(parent, (*visited, link))

    archive = [
        sample(n, t, checklist=c, derived_from=p) for n, (c, p, t) in nodes.items()
    ]
    links = [*nodes, "unknown", None]
    classified_df = samples.assign_roles(
        frame("samples", [metagenome("M", link) for link in links])
    )
    with_hosts_df = hosts.attach_hosts(
        classified_df, hosts.build_host_index(frame("sample_archive", archive))
    )
    actual_df = with_hosts_df.select(
        "link", "host_outcome", "host_accession", "host_tax_id", "hops"
    )
    expected = {link: resolve_host(link) for link in links}
    assert {row.link: row[1:] for row in actual_df.collect()} == expected
    assert len({outcome for outcome, *_ in expected.values()}) == 5
