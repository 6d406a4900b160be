"""Test that results are unchanged when tasks fail partway and are retried, as after executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tallyhouse.llm.jaccard import near_duplicate_groups
from tallyhouse.llm.phrase_dedup import remove_repeated_phrases
from tests.llm import test_jaccard, test_repeats
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    random_text,
    canonicalize_rows,
)

ROWS = [(n, apply_random_edits(random_text(120, n % 20), 1, n)) for n in range(60)]


@pytest.fixture
def unreliable(spark):
    @F.udf("string")
    def fail_on_first_attempt(doc_id, text):
        if doc_id % 10 == 9 and TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")
        return text

    return documents(spark, ROWS).withColumn(
        "text", fail_on_first_attempt("doc_id", "text")
    )


def test_near_duplicate_groups_recovers_from_task_failure(unreliable):
    assert canonicalize_rows(
        near_duplicate_groups(unreliable).collect()
    ) == canonicalize_rows(test_jaccard.brute_force_clusters(ROWS))


def test_remove_repeated_phrases_recovers_from_task_failure(unreliable):
    assert test_repeats.collect_canonical_rows(
        remove_repeated_phrases(unreliable)
    ) == canonicalize_rows(test_repeats.expected_phrases(ROWS, 35))
