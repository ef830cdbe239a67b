import random
from collections import defaultdict

import numpy as np
import pytest

from fleetspark.llm.window_join import MATCH_DTYPE, WINDOW_DTYPE, match_earliest_sources
from tests.support import assert_rows

SEGMENTS_SCHEMA = "stretch long, doc_id long, windows binary"


def generate_random_segments():
    """Yield several segments per document. Some have no windows; the rest share one signature."""
    rng = random.Random(3)
    signatures = [rng.getrandbits(64) for _ in range(150)]
    for segment_id in rng.sample(range(10_000), 300):
        segment_signatures = (
            [2**64 - 1, *rng.choices(signatures, k=8)] if segment_id % 10 else []
        )
        windows = [
            (signature, 3 * i, 3 * i + 4, 3 * i + 7)
            for i, signature in enumerate(segment_signatures)
        ]
        yield segment_id, rng.randint(-50, 50), windows


def brute_force_pairs(segments, min_matches):
    occurrences = defaultdict(list)
    matches_by_pair = defaultdict(list)
    for segment_id, doc_id, windows in segments:
        for signature, _, _, centre in windows:
            occurrences[signature].append((doc_id, segment_id, centre))
    for segment_id, doc_id, windows in segments:
        for signature, first, last, centre in windows:
            source_doc_id, source_segment_id, source_centre = min(
                occurrences[signature]
            )
            if source_doc_id < doc_id:
                for paired_segment_id in (source_segment_id, segment_id):
                    matches_by_pair[segment_id, paired_segment_id].append(
                        (first, last, source_centre - centre)
                    )
    for pair, matches in matches_by_pair.items():
        if len(matches) >= min_matches:
            target_bounds = [
                bound for first, last, _ in matches for bound in (first, last)
            ]
            source_bounds = [
                bound + offset
                for first, last, offset in matches
                for bound in (first, last)
            ]
            yield *pair, matches, min(target_bounds), max(target_bounds), min(
                source_bounds
            ), max(source_bounds)


@pytest.mark.parametrize(("min_matches", "shard_bytes"), [(1, 2_000), (3, 10**9)])
def test_windows_match_earliest_occurrence_of_their_signature(
    spark, min_matches, shard_bytes
):
    segments = list(generate_random_segments())
    rows = [
        (*ids, np.array(windows, WINDOW_DTYPE).tobytes()) for *ids, windows in segments
    ]
    pairs = match_earliest_sources(
        spark.createDataFrame(rows, SEGMENTS_SCHEMA), min_matches, shard_bytes
    )
    actual = [
        (*row[:2], np.frombuffer(row.matches, MATCH_DTYPE).tolist(), *row[3:])
        for row in pairs.collect()
    ]
    assert sorted(actual) == sorted(brute_force_pairs(segments, min_matches))


@pytest.mark.parametrize("rows", [[], [(1, 1, b"")]])
def test_returns_no_pairs_without_windows(spark, rows):
    assert_rows(
        match_earliest_sources(spark.createDataFrame(rows, SEGMENTS_SCHEMA)), []
    )
