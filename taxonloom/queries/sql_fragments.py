"""DuckDB SQL fragments shared by the queries' ``*_SQL`` constants."""

import json

from taxonloom.schemas import RECORD_KINDS


def first_text(name: str) -> str:
    """Return SQL for the text of an attribute's first entry."""
    return f"characteristics['{name}'][1].text"


def join_non_null(values: str) -> str:
    """Return SQL that joins a list's non-null values into a comma-separated string."""
    return f"coalesce(array_to_string({values}, ', '), '')"


def field_value(entries: str) -> str:
    """Return SQL that joins an attribute's text values; null if it or any value is missing."""
    texts = f"[e.text FOR e IN {entries}]"
    return f"CASE WHEN list_count({texts}) = len({entries}) THEN {join_non_null(texts)} END"


def size(entries: str) -> str:
    """Return SQL for the length of a list, treating null as empty."""
    return f"coalesce(len({entries}), 0)"


def number(text: str, max_digits: int = 18) -> str:
    """Return SQL that casts a string of ASCII digits to BIGINT; null if invalid."""
    return f"CASE WHEN regexp_full_match({text}, '[0-9]{{1,{max_digits}}}') THEN {text}::BIGINT END"


def date(text: str) -> str:
    """Return SQL that parses a yyyy-MM-dd date; null if invalid."""
    return rf"CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') THEN try({text}::DATE) END"


def ascii_lower(text: str) -> str:
    """Return SQL that lowercases ASCII letters only."""
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def try_parse_json(text: str, json_type: str) -> str:
    """Return SQL that parses JSON of the given type ('OBJECT' or 'ARRAY'); null otherwise."""
    return f"CASE WHEN try(json_type({text})) = '{json_type}' THEN {text}::JSON END"


def is_well_formed(xml: str) -> str:
    """Return SQL that compares opening and closing tag counts, as SQL can't fully parse XML."""
    n_opening = f"len(regexp_extract_all({xml}, '<[A-Za-z]([^<>]*[^/<>])?>'))"
    n_closing = f"len(regexp_extract_all({xml}, '</[^<>]+>'))"
    return rf"coalesce({n_opening} = {n_closing} AND regexp_matches({xml}, '[^?]>\s*$'), false)"


def sample_columns(sample: str) -> str:
    """Return a SQL select list that extracts typed columns from a sample's JSON."""
    entry_type = "STRUCT(text VARCHAR, unit VARCHAR, ontology_terms VARCHAR[])"
    tax_id = f"({sample} ->> 'taxId')"
    updated_at = f"({sample} ->> 'update')"
    list_columns = ", ".join(
        f"from_json({sample} -> '{kind.sample_list}', "
        f"'{json.dumps([dict.fromkeys(kind.schema.names, 'VARCHAR')])}') AS {kind.sample_list}"
        for kind in RECORD_KINDS
    )
    return rf"""
        {sample} ->> 'accession' AS accession,
        CASE WHEN json_type({sample}, 'taxId') IN ('BIGINT', 'UBIGINT') THEN try({tax_id}::BIGINT)
             WHEN json_type({sample}, 'taxId') = 'VARCHAR' THEN {number(tax_id)} END AS tax_id,
        CASE WHEN regexp_full_match({updated_at}, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
             THEN try({updated_at}::TIMESTAMPTZ) END AS updated_at,
        from_json(replace({sample} -> 'characteristics', '"ontologyTerms":', '"ontology_terms":'),
                  '"MAP(VARCHAR, {entry_type}[])"') AS characteristics,
        coalesce(json_array_length({sample}, 'relationships'), 0) AS n_relationships,
        {sample} ->> 'project_name' AS project_name,
        {list_columns}"""


PARSED_LINES_SQL = f"""
SELECT line_id, programme, study_id, landed_at, doc IS NULL AS is_malformed, {sample_columns("doc")}
FROM (SELECT *, {try_parse_json("line", "OBJECT")} AS doc FROM sample_lines)
"""

ACCEPTED_LINES_SQL = f"""
SELECT * FROM ({PARSED_LINES_SQL}) WHERE accession IS NOT NULL AND tax_id IS NOT NULL
"""
