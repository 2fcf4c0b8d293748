"""Tests that a skewed bucket is split into bounded-size tiles with no missing or duplicate comparisons."""

from collections import Counter, defaultdict

from shelfpulse.llm.tiles import assign_tiles


def test_each_probe_is_paired_with_each_member_exactly_once(spark):
    members_df = spark.range(200).selectExpr(
        "7 AS bucket",
        "id AS node",
        "id < 60 AS is_seeker",
        "3L AS n_rows",
        "10L AS n_columns",
    )
    rows_by_tile = defaultdict(list)
    for row in assign_tiles(members_df).collect():
        rows_by_tile[row.tile].append(row)
    pair_counts = Counter(
        (probe.node, candidate.node)
        for rows in rows_by_tile.values()
        for probe in rows
        for candidate in rows
        if probe.seeks and candidate.is_sought
    )
    assert pair_counts == Counter(
        (probe_id, member_id) for probe_id in range(60) for member_id in range(200)
    )
    assert all(
        len({row.node for row in rows}) == len(rows) < 70
        for rows in rows_by_tile.values()
    )
