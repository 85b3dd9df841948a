"""Tests for the operators that avoid large groups, against brute-force results."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise, permutations

import pytest
from pyspark.sql import functions as F

from rosterwire.operators.companions import top_companions
from rosterwire.operators.components import component_roots
from rosterwire.operators.exposure import earliest_exposure
from tests import model
from tests.compare import assert_same_rows, make_frame

MEMBERS_SCHEMA = "flight_id STRING, mm_leg_id STRING, staff_code STRING"


def test_connected_components_of_long_path_and_star_graphs(spark):
    path_nodes = random.Random(5).sample(range(300), 300)
    edges = [
        *pairwise(path_nodes),
        *((1500, leaf) for leaf in range(1000, 1200)),
        (7, 7),
        (2000, 2000),
    ]
    expected = [{"node": node, "root": 0} for node in range(1, 300)]
    expected += [{"node": node, "root": 1000} for node in [*range(1001, 1200), 1500]]
    assert_same_rows(
        component_roots(make_frame(spark, "a INT, b INT", edges), "a", "b"), expected
    )


@pytest.mark.parametrize(
    ("sizes", "largest_paired_crew"),
    [
        *(
            ([1, 2, 3, 5, 6] * 6 + [8, 15, 30, 60], threshold)
            for threshold in (1, 6, 100)
        ),
        ([2, 3, 4] + [18] * 20, 6),
    ],
)
def test_top_companions_is_independent_of_crew_size_threshold(
    spark, sizes, largest_paired_crew
):
    rng = random.Random(6)
    crews = [[f"E{code}" for code in rng.sample(range(70), size)] for size in sizes]
    pair_counts = Counter(pair for crew in crews for pair in permutations(crew, 2))
    expected = [
        {
            "staff_code": staff_code,
            "place": rank,
            "colleague_code": pair[1],
            "n_shared": pair_counts[pair],
        }
        for staff_code, pairs in model.group_by(
            pair_counts, lambda pair: pair[0]
        ).items()
        for rank, pair in enumerate(
            sorted(pairs, key=lambda pair: (-pair_counts[pair], pair))[:3], 1
        )
    ]
    members_df = make_frame(
        spark,
        MEMBERS_SCHEMA,
        [("F", str(leg), code) for leg, crew in enumerate(crews) for code in crew * 2],
    )
    assert_same_rows(
        top_companions(members_df, 3, largest_paired_crew, block_circles=7), expected
    )


def test_earliest_exposure_allows_longer_paths_but_not_same_day_propagation(spark):
    start = date(2024, 1, 10)
    crews = [
        (-1, "AZ"),
        (0, "A"),
        (9, "AD"),
        (1, "AB"),
        (1, "BX"),
        (2, "BC"),
        (3, "CD"),
        (4, "DE"),
    ]
    duties = [
        ("F", str(leg), code, start + timedelta(day))
        for leg, (day, crew) in enumerate(crews)
        for code in crew
    ]
    expected = [
        {"staff_code": code, "exposed_on": start + timedelta(day)}
        for day, code in enumerate("ABCDE")
    ]
    assert_same_rows(
        earliest_exposure(
            make_frame(spark, f"{MEMBERS_SCHEMA}, duty_date DATE", duties), start
        ),
        expected,
    )
