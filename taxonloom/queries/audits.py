"""Data quality queries on the sample archive and the records that reference it."""

from pyspark.sql import DataFrame, SparkSession

from taxonloom import vocabulary as v
from taxonloom.analytics import audits
from taxonloom.analytics.payloads import union_raw_payloads, profile_fields
from taxonloom.queries import sql_fragments as sql
from taxonloom.queries.samples import SAMPLE_ATTRIBUTES_SQL
from taxonloom.sources.landing import Landing


def data_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List runs, assemblies and analyses with a missing or invalid study or sample reference."""
    landing = Landing(spark, data_dir)
    return audits.find_unlinked_records(
        landing.reports(),
        landing.read("study_registry"),
        landing.read("sample_archive"),
    )


DATA_LINK_AUDIT_SQL = f"""
SELECT kind, study_id, record_accession, sample_accession,
       CASE WHEN study_id NOT IN (SELECT study_id FROM study_registry) THEN 'unregistered_study'
            WHEN coalesce(sample_accession, '') = '' THEN 'no_sample'
            WHEN accession IS NULL THEN 'unknown_sample'
            WHEN http_status <> 200 THEN 'unreadable_sample'
            WHEN own_tax_id <> tax_id THEN 'taxon_mismatch' END AS problem
FROM (SELECT 'read_run' AS kind, study_id, run_accession AS record_accession, sample_accession,
             {sql.number("tax_id")} AS own_tax_id FROM read_runs
      UNION ALL SELECT 'assembly', study_id, accession, sample_accession, NULL FROM assemblies
      UNION ALL SELECT 'analysis', study_id, analysis_accession, sample_accession, NULL
                FROM analyses)
LEFT JOIN sample_archive ON accession = sample_accession WHERE problem IS NOT NULL
"""


def attribute_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile attribute completeness per checklist."""
    return audits.profile_completeness(Landing(spark, data_dir).read("sample_archive"))


_IS_INFORMATIVE_SQL = "cleaned NOT IN ('', 'not collected', 'not provided', 'unknown')"

ATTRIBUTE_COMPLETENESS_SQL = f"""
SELECT checklist, item.key AS field_name, n_samples, count(*) AS n_present,
       count(*) FILTER ({_IS_INFORMATIVE_SQL}) AS n_informative,
       count(DISTINCT cleaned) FILTER ({_IS_INFORMATIVE_SQL}) AS n_values,
       n_informative / n_samples AS completeness
FROM (SELECT *, {sql.ascii_lower("trim(item.value[1].text, ' ')")} AS cleaned
      FROM (SELECT coalesce({sql.first_text(v.CHECKLIST)}, 'Wasn''t found') AS checklist,
                   count(*) OVER (PARTITION BY checklist) AS n_samples,
                   unnest(map_entries(characteristics)) AS item
            FROM sample_archive WHERE http_status = 200))
GROUP BY checklist, field_name, n_samples
"""


def attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sample export with the archive, attribute by attribute."""
    landing = Landing(spark, data_dir)
    return audits.find_changed_attributes(
        landing.read("samples"), landing.read("sample_archive")
    )


ATTRIBUTE_CHANGES_SQL = f"""
WITH paired AS (
    SELECT accession, s.characteristics AS exported, a.characteristics AS archived
    FROM samples s JOIN sample_archive a USING (accession) WHERE http_status = 200
    QUALIFY 1 = row_number() OVER (
        PARTITION BY accession ORDER BY updated_at DESC NULLS LAST, line_id DESC)
), earlier AS (
    WITH sample_archive AS (SELECT accession, exported AS characteristics FROM paired)
    {SAMPLE_ATTRIBUTES_SQL}
), later AS (
    WITH sample_archive AS (SELECT accession, archived AS characteristics FROM paired)
    {SAMPLE_ATTRIBUTES_SQL}
)
SELECT accession, field_name,
       CASE WHEN earlier.accession IS NULL THEN 'added' WHEN later.accession IS NULL THEN 'removed'
            WHEN earlier.field_value IS DISTINCT FROM later.field_value THEN 'changed'
       END AS change,
       earlier.field_value AS old_value, later.field_value AS new_value
FROM earlier FULL JOIN later USING (accession, field_name) WHERE change IS NOT NULL
"""


def individual_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find individual organisms whose samples have conflicting taxon or sex values."""
    return audits.find_conflicting_individuals(
        Landing(spark, data_dir).read("sample_archive")
    )


INDIVIDUAL_CONFLICTS_SQL = f"""
SELECT tolid, count(*) AS n_samples, list_sort(list_distinct(list(tax_id))) AS tax_ids,
       list_sort(list_distinct(list(
           if(sex IN ('', 'NOT COLLECTED', 'NOT PROVIDED', 'UNKNOWN'), NULL, sex)))) AS sexes
FROM (SELECT {sql.first_text(v.TOLID)} AS tolid, tax_id,
             translate(trim({sql.first_text(v.SEX)}, ' '),
                       'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS sex
      FROM sample_archive)
WHERE tolid <> '' GROUP BY tolid HAVING len(tax_ids) > 1 OR len(sexes) > 1
"""


def relationship_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parent links that differ between attributes and relationships or have invalid targets."""
    return audits.find_inconsistent_links(
        Landing(spark, data_dir).read("sample_archive")
    )


RELATIONSHIP_AUDIT_SQL = """
WITH claims AS (
    SELECT accession, link_type, unnest(characteristics['sample ' || link_type]).text AS target,
           true AS is_stated
    FROM (SELECT *, unnest(['derived from', 'symbiont of']) AS link_type FROM sample_archive)
    UNION ALL
    SELECT accession, link.type, link.target, false
    FROM (SELECT accession, unnest(relationships) AS link FROM sample_archive)
    WHERE link.source = accession AND link.type IN ('derived from', 'symbiont of')
)
SELECT claims.accession, link_type, target, bool_or(is_stated) AS in_attributes,
       bool_or(NOT is_stated) AS in_relationships,
       CASE WHEN target = claims.accession THEN 'self' WHEN http_status IS NULL THEN 'unknown'
            WHEN http_status <> 200 THEN 'unreadable' ELSE 'ok' END AS target_state
FROM claims LEFT JOIN sample_archive a ON a.accession = target WHERE target IS NOT NULL
GROUP BY claims.accession, link_type, target, http_status
HAVING NOT (in_attributes AND in_relationships AND target_state = 'ok')
"""


def organism_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unknown organism names to known scientific names within an edit distance of 2."""
    landing = Landing(spark, data_dir)
    return audits.suggest_spellings(
        landing.read("sample_archive"), landing.read("name_lookups")
    )


ORGANISM_NAME_SUGGESTIONS_SQL = f"""
WITH known AS (
    SELECT organism AS name FROM name_lookups
    WHERE json_array_length({sql.try_parse_json("match_body", "ARRAY")}) > 0
), unknown AS (
    SELECT {sql.first_text(v.ORGANISM)} AS organism, count(*) AS n_samples FROM sample_archive
    WHERE organism <> '' AND organism NOT IN (FROM known) GROUP BY organism
), alphabet AS (
    -- levenshtein counts bytes, so each non-ASCII character stands in as a control character.
    SELECT coalesce(string_agg(letter, ''), '') AS letters,
           array_to_string([chr(i::INTEGER) FOR i IN range(1, 32)], '') AS stand_ins
    FROM (SELECT DISTINCT unnest(regexp_extract_all(name, '[^ -~]')) AS letter
          FROM (FROM known UNION ALL SELECT organism FROM unknown))
), nearest AS (
    SELECT organism, name,
           levenshtein(translate({sql.ascii_lower("trim(organism, ' ')")}, letters, stand_ins),
                       translate({sql.ascii_lower("trim(name, ' ')")}, letters, stand_ins))
           AS distance
    FROM unknown, known, alphabet WHERE distance <= 2
    QUALIFY distance = min(distance) OVER (PARTITION BY organism)
)
SELECT organism, n_samples, min(name) AS suggestion, min(distance) AS distance,
       count(name) AS n_tied
FROM unknown LEFT JOIN nearest USING (organism) GROUP BY ALL
"""


def frequent_attribute_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent attribute values, as candidates for a controlled vocabulary."""
    return audits.find_frequent_values(Landing(spark, data_dir).read("sample_archive"))


FREQUENT_ATTRIBUTE_VALUES_SQL = """
SELECT field_name, field_text, count(*) AS estimate, sum(count(*)) OVER () AS n_total
FROM (SELECT item.key AS field_name, unnest(item.value).text AS field_text
      FROM (SELECT unnest(map_entries(characteristics)) AS item FROM sample_archive))
WHERE field_text IS NOT NULL GROUP BY field_name, field_text QUALIFY estimate * 1000 >= n_total
"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each field path and JSON type in the raw payloads, with first and last seen times."""
    tables = map(Landing(spark, data_dir).read, ("sample_lines", "api_pages"))
    return profile_fields(union_raw_payloads(*tables))


PAYLOAD_SCHEMA_DRIFT_SQL = """
WITH RECURSIVE payloads AS (
    SELECT 'sample_lines' AS source, line_id AS id, landed_at AS seen_at, line FROM sample_lines
    UNION ALL SELECT kind, page_id, fetched_at, body FROM api_pages
), walk AS (
    SELECT source, id, seen_at, '$' AS path, CASE WHEN json_valid(line) THEN line::JSON END AS value
    FROM payloads
    UNION ALL
    SELECT source, id, seen_at, path || child.step, coalesce(child.value, 'null'::JSON)
    FROM (SELECT * EXCLUDE (value), unnest(CASE json_type(value)
              WHEN 'ARRAY' THEN [{step: '[]', value: v} FOR v IN from_json(value, '["JSON"]')]
              WHEN 'OBJECT' THEN [
                  {step: if(ends_with(path, '.characteristics'), '.*', '.' || m.key),
                   value: m.value}
                  FOR m IN map_entries(from_json(value, '"MAP(VARCHAR, JSON)"'))] END) AS child
          FROM walk)
)
SELECT source, path,
       CASE WHEN value IS NULL THEN 'malformed'
            WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(value)) END AS json_type,
       count(*) AS n_values, count(DISTINCT id) AS n_payloads, min(seen_at) AS first_seen,
       max(seen_at) AS last_seen
FROM walk GROUP BY ALL
"""
