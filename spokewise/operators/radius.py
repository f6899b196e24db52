"""Joins by great-circle distance between tables that have valid ``lat`` and ``lon``.

Positions are converted to unit vectors and bucketed into cubic cells four radii wide, so a probe finds its
targets through an equi-join on one to eight cells, anywhere on the globe. Skewed cells are split:
:func:`find_pairs_within_radius` hashes their targets into shards, and :func:`partial_aggregate_within_radius`
subdivides them until most subcells lie entirely inside or outside a probe's radius, so that their targets
need no pairwise comparison.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    create_map,
    explode,
    floor,
    greatest,
    inline,
    lit,
    map_contains_key,
    map_from_entries,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from spokewise.functions.geo import chord_to_km, max_chord_length, unit_vector
from spokewise.functions.values import sum_columns
from spokewise.operators.joins import lookup
from spokewise.runtime import materialize, repartition_for_compute

SITES_PER_SHARD = 256
TESTS_PER_CELL = 1_000_000
MAX_SUBDIVISIONS = 24

CELL_KEY = ["_cell_x", "_cell_y", "_cell_z"]
SHARD_KEY = [*CELL_KEY, "_family", "_shard"]
PROBE_COLUMNS = ["_probe_x", "_probe_y", "_probe_z"]
TARGET_COLUMNS = ["_target_x", "_target_y", "_target_z"]
MIXED_FAMILY = "mixed"

Measures = Mapping[str, Callable[[str], Column]]


def find_pairs_within_radius(sites: DataFrame, radius_km: float) -> DataFrame:
    """Return ``id``, ``neighbour_id`` and ``distance_km`` for all ordered pairs of sites within the radius.

    Pairs with the same non-null ``name`` are excluded. A name that is frequent within a cell gets dedicated
    shards, which probes with that name skip, so those sites are never compared with each other.
    """
    chord = max_chord_length(radius_km)
    named_sites = sites.select(
        "id", concat(lit("named "), "name").alias("_name"), "lat", "lon"
    )
    targets = _with_target_cell(_to_target_vectors(named_sites), _cell_size(chord))
    shard_counts = materialize(_shard_counts(targets))
    sharded_targets = _assign_target_shards(lookup(targets, shard_counts, CELL_KEY))
    probes = _explode_to_candidate_shards(
        lookup(_explode_to_nearby_cells(named_sites, chord), shard_counts, CELL_KEY)
    )

    dist_sq = _squared_distance()
    names_differ = coalesce(col("_name") != col("_neighbour_name"), lit(True))
    pairs = (
        _sort_merge_join(probes, sharded_targets, SHARD_KEY)
        .filter((dist_sq <= chord**2) & names_differ)
        .filter("id != neighbour_id")
    )
    return pairs.select(
        "id", "neighbour_id", chord_to_km(sqrt(dist_sq)).alias("distance_km")
    )


def partial_aggregate_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    radius_km: float,
    measures: Measures,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each probe with partial aggregates over disjoint groups that cover all targets within the radius.

    ``measures`` maps a target column to its aggregate function, such as ``F.sum`` or ``F.min``. The targets
    in a group are also within the radius of each other. Probes match only targets with the same ``by`` values.
    """
    chord = max_chord_length(radius_km)
    key = [*by, *CELL_KEY]
    output_cols = [*probes.columns, *measures]
    side = _cell_size(chord)
    locations = targets.groupBy(*by, "lat", "lon").agg(
        *(aggregate(c).alias(c) for c, aggregate in measures.items())
    )
    probes = _explode_to_nearby_cells(probes, chord)
    targets = _with_target_cell(_to_target_vectors(locations), side)

    def join_within_radius(probe_df: DataFrame, target_df: DataFrame) -> DataFrame:
        return (
            _sort_merge_join(probe_df, target_df, key)
            .filter(_squared_distance() <= chord**2)
            .select(*output_cols)
        )

    results = []
    for _ in range(MAX_SUBDIVISIONS):
        skewed_cells = materialize(_find_skewed_cells(probes, targets, key))
        if skewed_cells.isEmpty():
            break

        # In cells without skew, compare every probe with every target in the cell.
        side /= 2
        skewed_targets = materialize(lookup(targets, skewed_cells, key, "left_semi"))
        flagged_cells = skewed_cells.withColumn("_crowded", lit(True))
        boxes = materialize(
            flagged_cells.join(
                _summarise_cells(skewed_targets, key, side, measures), key, "left"
            )
        )
        probes_with_box = lookup(probes, boxes, key)
        unskewed_probes = probes_with_box.filter(col("_crowded").isNull()).select(
            *probes.columns
        )
        results.append(
            join_within_radius(
                unskewed_probes, lookup(targets, skewed_cells, key, "left_anti")
            )
        )

        # A skewed cell is matched in full, pruned, or subdivided for the next iteration.
        min_dist_sq, max_dist_sq, diagonal_sq = _squared_box_distances()
        is_full_match = greatest(max_dist_sq, diagonal_sq) <= chord**2
        results.append(probes_with_box.filter(is_full_match).select(*output_cols))
        subcell_probes = (
            probes_with_box.filter((min_dist_sq <= chord**2) & ~is_full_match)
            .drop(*CELL_KEY)
            .select("*", inline("_halves"))
        )
        probes = materialize(subcell_probes.select(*probes.columns))
        targets = _with_target_cell(skewed_targets, side)
    return reduce(
        DataFrame.unionByName, [*results, join_within_radius(probes, targets)]
    )


def _cell_size(chord: float) -> float:
    """Return the cell width. Wider cells add distance checks, which are far cheaper than replicating probes."""
    return 4 * chord


def _to_target_vectors(points: DataFrame) -> DataFrame:
    return points.withColumns(dict(zip(TARGET_COLUMNS, unit_vector()))).drop(
        "lat", "lon"
    )


def _with_target_cell(targets: DataFrame, side: float) -> DataFrame:
    return targets.withColumns(_target_cell(side))


def _target_cell(side: float) -> dict[str, Column]:
    return {
        cell: floor(col(axis) / side) for cell, axis in zip(CELL_KEY, TARGET_COLUMNS)
    }


def _explode_to_nearby_cells(probes: DataFrame, chord: float) -> DataFrame:
    """Explode each probe into one row per cell that its search radius may overlap."""
    side = _cell_size(chord)
    probe_cells = probes.withColumns(dict(zip(PROBE_COLUMNS, unit_vector())))
    for cell, axis in zip(CELL_KEY, PROBE_COLUMNS):
        first = floor((col(axis) - chord) / side)
        last = floor((col(axis) + chord) / side)
        probe_cells = probe_cells.withColumn(cell, explode(sequence(first, last)))
    return probe_cells


def _sort_merge_join(
    probes: DataFrame, targets: DataFrame, key: Sequence[str]
) -> DataFrame:
    # Spark estimates each side's size before its rows are exploded, so prevent an automatic broadcast join.
    return repartition_for_compute(probes, *key).join(
        repartition_for_compute(targets, *key).hint("merge"), list(key)
    )


def _shard_counts(targets: DataFrame) -> DataFrame:
    """Return a family-to-shard-count map per skewed cell. A family is one frequent name, or all other names."""
    name_counts = targets.groupBy(*CELL_KEY, "_name").agg(count("*").alias("n"))
    family = coalesce(
        when(col("n") > SITES_PER_SHARD, col("_name")), lit(MIXED_FAMILY)
    ).alias("family")
    families = name_counts.groupBy(*CELL_KEY, family).agg(
        ceil(F.sum("n") / SITES_PER_SHARD).alias("shards")
    )
    shard_map = map_from_entries(collect_list(struct("family", "shards"))).alias(
        "_shards"
    )
    return (
        families.groupBy(*CELL_KEY)
        .agg(shard_map, F.max("shards").alias("most"))
        .filter(col("most") > 1)
        .drop("most")
    )


def _assign_target_shards(targets: DataFrame) -> DataFrame:
    """Hash the targets of each family across its shards. A cell without skew has a single shard."""
    family = when(map_contains_key("_shards", col("_name")), col("_name")).otherwise(
        MIXED_FAMILY
    )
    return targets.select(
        *CELL_KEY,
        family.alias("_family"),
        pmod(xxhash64("id"), coalesce(col("_shards")[family], lit(1))).alias("_shard"),
        col("id").alias("neighbour_id"),
        col("_name").alias("_neighbour_name"),
        *TARGET_COLUMNS,
    )


def _explode_to_candidate_shards(probes: DataFrame) -> DataFrame:
    """Explode each probe into one row per shard of its cell, skipping shards dedicated to its own name."""
    shard_map = coalesce("_shards", create_map(lit(MIXED_FAMILY), lit(1).cast("long")))
    return (
        probes.select(
            "id",
            "_name",
            *PROBE_COLUMNS,
            *CELL_KEY,
            explode(shard_map).alias("_family", "_count"),
        )
        .filter(~col("_family").eqNullSafe(col("_name")))
        .withColumn("_shard", explode(sequence(lit(0), col("_count") - 1)))
    )


def _find_skewed_cells(
    probes: DataFrame, targets: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the cells with too many comparisons for one task, or too many rows on either side of the join."""
    combined = probes.select(*key, lit(False).alias("_is_target")).union(
        targets.select(*key, lit(True))
    )
    load = (count_if("_is_target") + 1.0) * (count_if(~col("_is_target")) + 1.0)
    return (
        combined.groupBy(*key)
        .agg(load.alias("_load"))
        .filter(col("_load") > TESTS_PER_CELL)
        .select(*key)
    )


def _summarise_cells(
    targets: DataFrame, key: Sequence[str], subcell_size: float, measures: Measures
) -> DataFrame:
    """Return each cell's target bounding box, non-empty subcells (at most eight) and aggregated measures."""
    subcell = struct(
        *(value.alias(cell) for cell, value in _target_cell(subcell_size).items())
    )
    return targets.groupBy(*key).agg(
        *(F.min(axis).alias(f"{axis}_low") for axis in TARGET_COLUMNS),
        *(F.max(axis).alias(f"{axis}_high") for axis in TARGET_COLUMNS),
        collect_set(subcell).alias("_halves"),
        *(aggregate(column).alias(column) for column, aggregate in measures.items()),
    )


def _squared_distance() -> Column:
    return _squared_length(
        col(probe) - col(target) for probe, target in zip(PROBE_COLUMNS, TARGET_COLUMNS)
    )


def _squared_box_distances() -> tuple[Column, Column, Column]:
    """Return the probe's squared minimum and maximum distances to the bounding box, and the squared box diagonal."""
    axes = [
        (col(p), col(f"{t}_low"), col(f"{t}_high"))
        for p, t in zip(PROBE_COLUMNS, TARGET_COLUMNS)
    ]
    return (
        _squared_length(
            greatest(low - coord, coord - high, lit(0.0)) for coord, low, high in axes
        ),
        _squared_length(
            greatest(coord - low, high - coord) for coord, low, high in axes
        ),
        _squared_length(high - low for _, low, high in axes),
    )


def _squared_length(components: Iterable[Column]) -> Column:
    return sum_columns(component * component for component in components)
