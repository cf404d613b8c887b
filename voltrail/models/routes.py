"""Cluster drives that follow the same roads into route families.

A track is the set of map cells that a drive visits. Its MinHash signature (Broder, 1997) has a fixed size
regardless of drive length, and the fraction of matching positions in two signatures estimates the tracks'
Jaccard similarity. Locality-sensitive hashing (LSH) maps each signature band to a bucket, so similar tracks
are likely to collide. A drive is compared only with the leader of each of its buckets, which keeps the cost
linear even if every drive takes the same road.

Drives are grouped around pivot drives, as in pivot clustering (Ailon et al., 2008): near-duplicates are
clustered into variants, then variants into families. Every drive is at most two hops from its family's
pivot, so a chain of slightly different routes can't merge a whole city into one cluster.
"""

from pyspark.sql import DataFrame

from voltrail.functions.geo import to_packed_cell
from voltrail.functions.numbers import round_total
from voltrail.functions.rows import to_aliased_columns
from voltrail.operators.battery import IS_PLAUSIBLE
from voltrail.operators.energy import compute_whole_session_energy
from voltrail.scaling.joins import Lookup
from voltrail.scaling.ranking import rank_within_groups
from voltrail.sources.scratch import materialize

# Cells per degree. A cell spans about 400 metres, more than a car travels between two pings.
_TRACK_CELLS = 256
_LSH_BANDS = 16
_LSH_BAND_SIZE = 3
_SIGNATURE_SIZE = _LSH_BANDS * _LSH_BAND_SIZE
# A row with a signature takes about as much memory as this many narrow rows.
_SIGNATURE_ROWS = 5


def cluster_route_families(
    silver: DataFrame,
    plugins: Lookup,
    variant_similarity: float = 0.8,
    family_similarity: float = 0.6,
    min_sessions: int = 3,
    min_km: float = 5,
) -> DataFrame:
    """Return one row per plausible plug-in drive, with its route family and that family's rank by energy per km.

    `variant` and `family` are the session keys of pivot drives. Estimated Jaccard similarity is at least
    `variant_similarity` between a drive and its variant, and at least `family_similarity` between a variant and
    its family. Only families with at least `min_sessions` drives and `min_km` are ranked, since a single
    outlier drive is not representative of its route.
    """
    tracks = materialize(_build_track_signatures(silver, plugins))
    variants = _cluster_tracks(tracks, variant_similarity).toDF(
        "session_key", "variant"
    )
    pivots = materialize(tracks.join(variants, "session_key", "left_anti"))
    families = Lookup(
        _cluster_tracks(pivots, family_similarity).toDF("variant", "family"),
        ["variant"],
    )

    drive_columns = tracks.drop("signature").columns
    with_variant = tracks.join(variants, "session_key", "left").selectExpr(
        *drive_columns, "nvl(variant, session_key) AS variant"
    )
    members = materialize(
        families.join(with_variant, "left").selectExpr(
            *with_variant.columns, "nvl(family, variant) AS family"
        )
    )
    family_aggs = {
        "family_sessions": "count(*)",
        "family_km": round_total("sum(distance_km)", 3),
        "family_wh_per_km": round_total("sum(net_consumed_wh) / sum(distance_km)", 3),
    }
    is_rankable = f"family_sessions >= {min_sessions} AND family_km >= {min_km}"
    order_by = [f"NOT ({is_rankable})", "0 - family_wh_per_km", "family"]
    ranked = rank_within_groups(
        members.groupBy("family").agg(*to_aliased_columns(family_aggs)), [], order_by
    )
    family_stats = ranked.selectExpr(
        "family", *family_aggs, f"IF({is_rankable}, position, NULL) AS family_position"
    )
    return Lookup(family_stats, ["family"]).join(members, is_stored=True)


def _build_track_signatures(silver: DataFrame, plugins: Lookup) -> DataFrame:
    with_cell = silver.selectExpr(
        "*", f"{to_packed_cell('lat', 'lon', _TRACK_CELLS)} AS cell"
    )
    minhash_aggs = {
        f"min_{i}": f"min(IF(cell IS NULL, NULL, hash({i}, cell)))"
        for i in range(_SIGNATURE_SIZE)
    }
    drives = compute_whole_session_energy(with_cell, plugins, minhash_aggs).filter(
        IS_PLAUSIBLE
    )
    return drives.selectExpr(
        "session_key",
        "veh_id",
        "distance_km",
        "net_consumed_wh",
        f"array({', '.join(minhash_aggs)}) AS signature",
    )


def _cluster_tracks(tracks: DataFrame, min_similarity: float) -> DataFrame:
    """Assign each materialized track to a pivot, returned in the `model` column. Pivots themselves get no row.

    A track with no similar bucket leader becomes a pivot, and a track similar to a pivot is assigned to it. The
    few tracks whose similar leaders are all non-pivots are clustered among themselves in another iteration.
    """
    pending = tracks.select("session_key", "signature")
    assignments = pending.selectExpr("session_key", "session_key AS model").limit(0)
    while (n_pending := pending.count()) > 1:
        candidates = materialize(
            _find_similar_leaders(pending, n_pending, min_similarity)
        )
        non_pivots = candidates.select("session_key").distinct()
        pivot_matches = Lookup(non_pivots.toDF("model"), ["model"], n_pending).join(
            candidates, "left_anti", is_stored=True
        )
        best_matches = pivot_matches.groupBy("session_key").agg(
            *to_aliased_columns({"model": "max(struct(overlap, model)).model"})
        )
        assignments = assignments.union(best_matches)
        unassigned = non_pivots.join(best_matches, "session_key", "left_anti")
        pending = materialize(pending.join(unassigned, "session_key", "left_semi"))
    return assignments


def _find_similar_leaders(
    tracks: DataFrame, n_tracks: int, min_similarity: float
) -> DataFrame:
    """Pair each track with the similar leaders of its LSH buckets. A bucket's leader has the lowest key hash."""
    band_hashes = (
        f"xxhash64({band}, slice(signature, {band * _LSH_BAND_SIZE + 1}, {_LSH_BAND_SIZE}))"
        for band in range(_LSH_BANDS)
    )
    bucketed = tracks.selectExpr(
        "*", f"explode(array({', '.join(band_hashes)})) AS bucket"
    )
    bucket_aggs = {
        "leader": "min(struct(xxhash64(session_key), session_key, signature))",
        "n": "count(*)",
    }
    shared_buckets = (
        bucketed.groupBy("bucket").agg(*to_aliased_columns(bucket_aggs)).filter("n > 1")
    )
    leaders = Lookup(
        shared_buckets, ["bucket"], n_tracks * _LSH_BANDS // 2 * _SIGNATURE_ROWS
    )

    n_matching = "size(array_remove(zip_with(signature, leader.signature, (own, other) -> own = other), false))"
    pairs = leaders.join(bucketed, is_stored=True).filter(
        "leader.session_key != session_key"
    )
    candidate_exprs = {
        "model": "leader.session_key",
        "overlap": f"{n_matching} / {_SIGNATURE_SIZE}",
    }
    return pairs.select("session_key", *to_aliased_columns(candidate_exprs)).filter(
        f"overlap >= {min_similarity}"
    )
