"""Evaluate models on held-out rows or on synthetic data with a known structure."""

import random
from collections import Counter, defaultdict
from statistics import mean, median

import pytest

from taxonloom.models import checklists, run_sizes
from taxonloom.models.communities import find_modules
from taxonloom.models.symbiont_ranking import suggest_symbionts
from taxonloom.operators.taxonomy import parse_lineages
from taxonloom.queries import predictions, symbiosis
from tests.builders import HOST_CHECKLIST, METAGENOME_CHECKLIST, sample, taxon
from tests.comparing import collect_by_key, run_sql

PAIRS_SCHEMA = "host_tax_id BIGINT, symbiont_tax_id BIGINT"


def test_held_out_checklist_predictions_are_accurate_and_deterministic(spark, data_dir):
    first_run, second_run = (
        sorted(predictions.checklist_suggestions(spark, data_dir).collect())
        for _ in range(2)
    )
    hits_by_label = defaultdict(list)
    for row in first_run:
        assert (
            row.predicted in (HOST_CHECKLIST, METAGENOME_CHECKLIST, "CHK_BIN")
            and 0 <= row.confidence <= 1
        )
        hits_by_label[row.label].append(row.predicted == row.label)
    del hits_by_label[None]
    assert len(hits_by_label) == 3 and mean(map(mean, hits_by_label.values())) >= 0.7
    assert first_run == second_run


def test_checklist_model_avoids_label_leakage_and_handles_missing_features(
    frame, tmp_path
):
    def tokenize(*rows):
        return checklists.with_label_and_tokens(frame("sample_archive", list(rows)))

    train_rows = [sample("H", note="leg")] * 30 + [
        sample("M", checklist=METAGENOME_CHECKLIST, note="mud")
    ] * 3
    checklists.train_checklist_model(tokenize(*train_rows), str(tmp_path / "model"))
    test_df = tokenize(
        sample("mislabelled", note="mud"), sample("bare", characteristics=None)
    )
    actual = collect_by_key(
        checklists.predict_checklists(test_df, str(tmp_path / "model")), "accession"
    )
    assert (actual["mislabelled"].label, actual["mislabelled"].predicted) == (
        HOST_CHECKLIST,
        METAGENOME_CHECKLIST,
    )
    assert actual["bare"].predicted is not None


@pytest.mark.parametrize(("n_examples", "confidence"), [(0, 0.3333), (5, 1.0)])
def test_checklist_model_fits_empty_or_single_class_data(
    frame, tmp_path, n_examples, confidence
):
    samples_df = checklists.with_label_and_tokens(
        frame("sample_archive", [sample("H", note="leg")] * 5)
    )
    checklists.train_checklist_model(
        samples_df.limit(n_examples), str(tmp_path / "model")
    )
    prediction = checklists.predict_checklists(
        samples_df, str(tmp_path / "model")
    ).first()
    assert prediction.predicted is not None and prediction.confidence == confidence


def test_held_out_run_size_median_error_is_within_20_percent(spark, data_dir):
    rows = predictions.run_size_model(spark, data_dir).collect()
    assert all(0 < row.predicted_bytes < float("inf") for row in rows)
    errors = [
        abs(row.predicted_bytes / row.actual_bytes - 1)
        for row in rows
        if row.actual_bytes
    ]
    assert len(errors) > 100 and median(errors) <= 0.2


def test_size_model_ignores_outliers_and_handles_unseen_methods(frame, tmp_path):
    method_fields = ", ".join(f"{name} STRING" for name in run_sizes.LEVELS[0])
    schema = f"{method_fields}, base_count BIGINT, actual_bytes BIGINT"
    long_read = ("LONG", "L1", "WGS", "SINGLE")
    short_read = ("SHORT", "S1", "WGS", "PAIRED")
    train_rows = (
        [(*long_read, 100, 200)] * 6
        + [(*long_read, 1, 10**12)]
        + [(*short_read, 100, 30)] * 20
    )
    run_sizes.train_size_model(frame(schema, train_rows), str(tmp_path / "model"))

    test_methods = [long_read, ("LONG", "new model", "new strategy", None), (None,) * 4]
    test_df = frame(schema, [(*method, 1000, None) for method in test_methods])
    actual = collect_by_key(
        run_sizes.predict_sizes(test_df, str(tmp_path / "model")), "instrument_model"
    )
    assert [actual[method[1]].predicted_bytes for method in test_methods] == [
        2000,
        2000,
        300,
    ]


def modularity(edges, node_modules):
    """Compute Barber's bipartite modularity directly from its definition."""
    module_pairs = [
        (node_modules["host", host], node_modules["symbiont", symbiont])
        for host, symbiont in edges
    ]
    host_degrees, symbiont_degrees = (Counter(side) for side in zip(*module_pairs))
    expected_edges = sum(
        n * symbiont_degrees[module] for module, n in host_degrees.items()
    ) / len(edges)
    return (sum(a == b for a, b in module_pairs) - expected_edges) / len(edges)


def test_planted_communities_are_recovered(frame):
    rng = random.Random(1)
    edges = [
        (host, symbiont)
        for host in range(120)
        for symbiont in range(40)
        if rng.random() < (0.35 if host % 4 == symbiont % 4 else 0.01)
    ]
    rows = find_modules(frame(PAIRS_SCHEMA, edges)).collect()
    detected = {(row.side, row.tax_id): row.module for row in rows}
    planted = {node: node[1] % 4 for node in detected}
    assert len(detected) == len(rows) and sum(
        row.n_partners for row in rows
    ) == 2 * len(edges)
    assert rows[0].modularity == pytest.approx(modularity(edges, detected))
    assert rows[0].modularity >= 0.97 * modularity(edges, planted)


def test_communities_have_high_modularity_on_sample_tables(spark, data_dir):
    edges = [
        tuple(row.values())[:2] for row in run_sql(symbiosis.ASSOCIATIONS_SQL, data_dir)
    ]
    rows = symbiosis.host_symbiont_modules(spark, data_dir).collect()
    assert modularity(edges, {(row.side, row.tax_id): row.module for row in rows}) > 0.4


def test_held_out_symbiont_recall_beats_popularity_baseline(frame):
    rng = random.Random(2)
    family_symbionts = [range(start, start + 3) for start in range(1, 25, 3)]
    truth = {
        host: {0, *rng.sample(family_symbionts[host % 8], 2)} for host in range(200)
    }
    held_out = set(rng.sample(range(200), 50))
    train_pairs = [
        (host, symbiont) for host in truth.keys() - held_out for symbiont in truth[host]
    ]
    taxa = [
        taxon(host, genus=f"G{host}", family=f"F{host % 8}", order="O")
        for host in truth
    ]
    suggestions_df = suggest_symbionts(
        frame("host_tax_id BIGINT", [(host,) for host in [*truth, 999]]),
        frame(PAIRS_SCHEMA, train_pairs),
        parse_lineages(frame("taxon_xml", taxa)),
        n=4,
    )
    suggestions_by_host = defaultdict(set)
    for row in suggestions_df.collect():
        suggestions_by_host[row.host_tax_id].add(row.symbiont_tax_id)

    def compute_recall(suggest):
        return mean(
            len(truth[host] & suggest(host)) / len(truth[host]) for host in held_out
        )

    # A host without a lineage falls back to the most common symbionts across all hosts.
    popular = suggestions_by_host.pop(999)
    assert suggestions_by_host.keys() == held_out and 0 in popular
    assert (
        compute_recall(suggestions_by_host.get)
        > 0.95
        > 2 * compute_recall(lambda host: popular)
    )


def test_unscreened_species_get_five_suggestions_on_sample_tables(spark, data_dir):
    screened_hosts = {
        row["host_tax_id"] for row in run_sql(symbiosis.ASSOCIATIONS_SQL, data_dir)
    }
    rows = symbiosis.symbiont_suggestions(spark, data_dir).collect()
    counts_by_host = Counter(row.host_tax_id for row in rows)
    assert set(counts_by_host.values()) == {5} and screened_hosts.isdisjoint(
        counts_by_host
    )
