"""Accessors for sample attributes in ``characteristics``, a map from name to array of entries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxonloom.functions.text import to_sql_literals
from taxonloom.vocabulary import DERIVED_FROM, SYMBIONT_OF


def attribute_entries(name: str) -> Column:
    """Return an attribute's entries, or null if the sample lacks the attribute."""
    return F.expr(_entries(name))


def attribute_texts(name: str) -> Column:
    """Return the ``text`` values of an attribute, or null if the sample lacks the attribute."""
    return F.expr(f"{_entries(name)}.text")


def first_text(name: str) -> Column:
    """Return the first entry's ``text``, or null if the attribute, entry or text is missing."""
    return F.expr(f"get({_entries(name)}, 0).text")


def parent_link() -> Column:
    """Return a sample's parent accession: its source sample, falling back to its host."""
    return F.coalesce(first_text(DERIVED_FROM), first_text(SYMBIONT_OF))


def joined_texts(name: str) -> Column:
    """Concatenate an attribute's ``text`` values, returning null if any of them is null."""
    return F.expr(_joined_texts_sql(_entries(name)))


def joined_units(entries: str) -> Column:
    """Concatenate the units in an ``attribute_entries`` column."""
    return F.expr(_joined_units_sql(entries))


def joined_terms(entries: str) -> Column:
    """Concatenate the first ontology term of each entry in an ``attribute_entries`` column."""
    return F.expr(_joined_terms_sql(entries))


def collapsed_entry(name_col: str, entries: str) -> Column:
    """Build struct(field_name, field_value, unit, ontology_term) from name and entries columns."""
    return F.expr(_collapsed_entry_sql(name_col, entries))


def collapsed_attributes() -> Column:
    """Apply ``collapsed_entry`` to each attribute with a non-null entry array, in stored order."""
    non_null = "filter(map_entries(characteristics), item -> item.value IS NOT NULL)"
    return F.expr(
        f"transform({non_null}, item -> {_collapsed_entry_sql('item.key', 'item.value')})"
    )


def attribute_values() -> Column:
    """Map attributes to their concatenated ``text``, in a struct to distinguish null from absent."""
    value = f"if(entries IS NULL, NULL, struct({_joined_texts_sql('entries')} AS text))"
    return F.expr(
        f"transform_values(coalesce(characteristics, map()), (name, entries) -> {value})"
    )


def _entries(name: str) -> str:
    return f"characteristics[{to_sql_literals(name)}]"


def _joined_texts_sql(entries: str) -> str:
    # The two array_join results match only if no text is null. Unlike a lambda, this uses codegen.
    return f"""
        CASE WHEN size({entries}.text) = 1 THEN get({entries}, 0).text
             WHEN array_join({entries}.text, ', ') = array_join({entries}.text, ', ', '?')
             THEN array_join({entries}.text, ', ') END"""


def _joined_units_sql(entries: str) -> str:
    return f"array_join({entries}.unit, ', ')"


def _joined_terms_sql(entries: str) -> str:
    return (
        f"array_join(transform({entries}.ontology_terms, terms -> get(terms, 0)), ', ')"
    )


def _collapsed_entry_sql(name_col: str, entries: str) -> str:
    return f"""
        struct({name_col} AS field_name, {_joined_texts_sql(entries)} AS field_value,
               {_joined_units_sql(entries)} AS unit, {_joined_terms_sql(entries)} AS ontology_term)"""
