from random import Random

import numpy as np
import pytest

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, create_df, values
from voltrail.llm.toxicity import (
    Features,
    drop_toxic,
    fit_cumulative_link,
    fit_severity,
    grade_toxicity,
)

LABELS_SCHEMA = "doc_id bigint, grade int"
# Made-up placeholders for insults, in order of increasing severity.
INSULTS_BY_GRADE = (
    (),
    ("grumph", "snarf"),
    ("blatch", "fizzwit"),
    ("zorgle", "vexcrud"),
)


def make_graded_text(grade, seed):
    return " ".join([prose(30, seed), *INSULTS_BY_GRADE[grade], prose(30, -seed)])


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark, [*((n, make_graded_text(n % 4, n)) for n in range(400)), *EDGE_CASE_ROWS]
    )
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [
            *((n, n % 4) for n in range(400)),
            (9_001, 0),
            (9_006, 0),
            (9_004, None),
            (None, 3),
        ],
    )
    return fit_severity(docs_df, labels_df, "grade")


def test_cumulative_link_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([0, 1, 2.5, 4])
    thresholds = np.array([1, 3, 5.5])
    matrix = rng.random((8_000, len(weights))) < 0.4
    grades = np.searchsorted(
        thresholds, matrix @ weights + rng.logistic(size=len(matrix))
    )
    features = Features(len(matrix), *np.nonzero(matrix), np.ones(matrix.sum()))
    fitted_params = np.concatenate(fit_cumulative_link(features, grades, len(weights)))
    assert fitted_params == pytest.approx([*weights, *thresholds], abs=0.15)


def test_predicts_grades_for_unseen_texts(spark, model):
    predictions = grade_toxicity(
        documents(
            spark, ((n, make_graded_text(n % 4, n)) for n in range(1_000, 1_100))
        ),
        model,
    ).collect()
    assert (np.diff(model.thresholds) > 0).all() and len(model.thresholds) == 3
    assert all(
        (row.grade, row.toxic) == (row.doc_id % 4, row.doc_id % 4 > 0)
        for row in predictions
    )
    assert max(abs(row.severity - row.doc_id % 4) for row in predictions) < 0.25


def test_drops_only_toxic_rows_including_insult_at_end_of_long_text(spark, model):
    filtered_df = drop_toxic(
        documents(
            spark,
            [
                (1, f"{LONG_TEXT} ZORGLE!"),
                (None, make_graded_text(3, 1)),
                *EDGE_CASE_ROWS,
            ],
        ),
        model,
    )
    assert_same_rows(filtered_df, with_conflicting_columns(EDGE_CASE_ROWS))
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_infers_severity_grades_from_binary_labels(spark):
    def make_text_with_insults(n_insults, seed):
        return " ".join(
            [
                prose(40, seed),
                *Random(seed).sample(sum(INSULTS_BY_GRADE, ()), n_insults),
            ]
        )

    docs_df = documents(
        spark, ((n, make_text_with_insults(n % 4 * 2, n)) for n in range(400))
    )
    severity_model = fit_severity(
        docs_df,
        create_df(spark, LABELS_SCHEMA, ((n, min(n % 4, 1)) for n in range(400))),
        "grade",
        top_grades=3,
    )
    severities = severity_model.exceedance(
        [make_text_with_insults(n, 999).encode() for n in (0, 2, 4, 6)]
    ).sum(axis=1)
    assert severities == pytest.approx([0, 1, 2, 3], abs=0.25)


@pytest.mark.parametrize(
    "labels", [[], [(9_004, 0), (9_005, 0)]], ids=["none", "all harmless"]
)
def test_model_trained_without_toxic_labels_flags_nothing(spark, labels):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    severity_model = fit_severity(
        docs_df, create_df(spark, LABELS_SCHEMA, labels), "grade", top_grades=3
    )
    assert values(grade_toxicity(docs_df, severity_model).drop("doc_id")) == [
        (0.0, 0, 0.0, False)
    ] * len(EDGE_CASE_ROWS)
    assert grade_toxicity(documents(spark, []), severity_model).collect() == []
