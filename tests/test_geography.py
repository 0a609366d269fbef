"""Test coordinates, neighbourhoods and regions, including at the poles and the antimeridian."""

import random

import numpy as np
import pytest

from taxonloom.analytics import geography
from taxonloom.analytics.neighbourhoods import count_neighbours
from taxonloom.models.regions import cluster_sites
from taxonloom.queries.geography import collection_regions
from tests.builders import sample
from tests.comparing import collect_by_key

SITES_SCHEMA = "latitude DOUBLE, longitude DOUBLE"


def unit_vectors(sites):
    lat, lon = np.radians(np.array(sites, dtype=float)).T
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )


def great_circle_km(a, b):
    """Return pairwise great-circle distances in km between the 3D vectors in ``a`` and ``b``."""
    a, b = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (a, b))
    chords = np.linalg.norm(a[:, None] - b[None], axis=2)
    return 2 * 6371 * np.arcsin(np.minimum(chords / 2, 1))


def test_coordinate_status_uses_first_matching_rule(frame):
    cases = {
        (None, None): "missing",
        ("north", None): "incomplete",
        ("1,5", "2"): "not_numeric",
        ("1.", "200"): "not_numeric",
        ("1e1", "2"): "not_numeric",
        ("\t1", "2"): "not_numeric",
        ("90.01", "0"): "out_of_range",
        ("-0.0", "+0"): "zero",
        (" -90 ", "180"): "valid",
        ("-0", "5"): "valid",
    }
    rows = [sample(repr(case), lat=case[0], lon=case[1]) for case in cases]
    actual = collect_by_key(
        geography.with_coordinates(frame("sample_archive", rows)), "accession"
    )
    assert {case: actual[repr(case)].coordinate_status for case in cases} == cases
    assert str(actual[repr(("-0", "5"))].latitude) == "0.0"


def test_grid_cells_clamp_at_pole_and_wrap_at_antimeridian(frame):
    rows = [sample("S1", lat="90", lon="180"), sample("S2", lat="-0.5", lon="179.9")]
    cells_df = geography.aggregate_by_grid_cell(frame("sample_archive", rows))
    assert sorted(cells_df.collect()) == [
        (-1, 179, 1, 1, 0, 0.0),
        (89, -180, 1, 1, 0, 0.0),
    ]


@pytest.mark.parametrize("sites_per_tile", [2, 32])
def test_neighbour_counts_match_brute_force(frame, sites_per_tile):
    rng = random.Random(9)

    def make_sites(n, lat, lon, lat_span, lon_span):
        return [
            (
                lat + rng.random() * lat_span,
                (lon + rng.random() * lon_span + 180) % 360 - 180,
            )
            for _ in range(n)
        ]

    sites = make_sites(700, 10, 10, 0.12, 0.12) + make_sites(
        100, 10.05, 10.05, 1e-4, 1e-4
    )
    sites += make_sites(100, -17, 179.9, 0.1, 0.2) + make_sites(
        100, 89.92, -180, 0.08, 360
    )
    sites += [(90.0, 0.0), (90.0, 77.0), (5.0, 180.0), (5.0, -180.0), (-40.0, 3.0)]
    rows = [(*site, rng.choice([None, *range(300)])) for site in sites + sites[::3]]

    in_radius = (
        great_circle_km(unit_vectors(sites), unit_vectors([row[:2] for row in rows]))
        <= 5
    )
    expected = []
    for site, mask in zip(sites, in_radius):
        neighbours = [rows[i] for i in np.flatnonzero(mask)]
        taxa = {row[2] for row in neighbours} - {None}
        expected.append(
            (*site, len({row[:2] for row in neighbours}), len(neighbours), len(taxa))
        )
    counts_df = count_neighbours(
        frame(f"{SITES_SCHEMA}, tax_id BIGINT", rows), 5, sites_per_tile
    )
    assert sorted(counts_df.collect()) == sorted(expected)


def assert_regions_converged(rows, n_regions):
    regions = np.array([row.region for row in rows])
    coords = dict(
        sorted({(row.region, (row.centre_lat, row.centre_lon)) for row in rows})
    )
    assert list(coords) == list(range(n_regions))

    points = unit_vectors([row[:2] for row in rows])
    centres = unit_vectors(list(coords.values()))
    distances = great_circle_km(points, centres)
    assigned_distances = distances[np.arange(len(rows)), regions]
    means = np.array([points[regions == region].mean(axis=0) for region in coords])
    global_mean_distances = great_circle_km(points, points.mean(axis=0, keepdims=True))
    assert (assigned_distances <= distances.min(axis=1) + 1e-3).all()
    assert great_circle_km(means, centres).diagonal().max() <= 50
    assert (assigned_distances**2).sum() <= 0.1 * (
        global_mean_distances**2
    ).sum() + 1e-9


def test_regions_converge_on_sample_tables(spark, data_dir):
    assert_regions_converged(collection_regions(spark, data_dir).collect(), 20)


@pytest.mark.parametrize(
    ("n_sites", "lat_span", "lon_span"),
    [(7, 170, 360), (21, 170, 360), (600, 170, 360), (400, 0.05, 0.05)],
)
def test_regions_converge_on_random_sites(frame, n_sites, lat_span, lon_span):
    rng = random.Random(n_sites)
    sites = [
        ((rng.random() - 0.5) * lat_span, (rng.random() - 0.5) * lon_span % 360 - 180)
        for _ in range(n_sites)
    ]
    rows = cluster_sites(frame(SITES_SCHEMA, sites)).collect()
    assert sorted(row[:2] for row in rows) == sorted(sites)
    assert_regions_converged(rows, min(n_sites, 20))
