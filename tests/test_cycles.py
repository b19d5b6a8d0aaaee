"""Jobs that run every year or month, and who holds the retention talks."""

import pytest

from staffrisk.operators import org
from staffrisk.plans import scoring, training
from staffrisk.plans.tables import HRData

from .conftest import scale_dir


def test_worklist_passes_over_managers_who_left(spark):
    managers = {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 6, 7: 8, 8: 7, 9: 10, 10: 11, 11: 10, 12: 99, 13: 14, 14: 13, 15: 4}
    serving = [1, 5, 6, 7, 8, 9, 12, 13, 15]  # 2, 3, 4, 10, 11 and 14 have left
    staff = spark.createDataFrame(list(managers.items()), "emp_id long, manager_id long")
    scored = spark.createDataFrame([(e, 0.5 if e in (5, 15) else e / 100, e > 8) for e in serving], "emp_id long, score double, flagged boolean")
    got = {r.emp_id: (r.talk_with, r.steps_up, r.list_rank) for r in org.retention_worklist(staff, scored).collect()}
    # 6 leads to itself, 9 into a circle of people who left, 12 to an unknown id, 13 back to itself.
    assert got == {5: (1, 4, 1), 15: (1, 4, 2), 7: (8, 1, 1), 8: (7, 1, 1),
                   13: (None, None, 1), 12: (None, None, 2), 9: (None, None, 3), 6: (None, None, 4), 1: (None, None, 5)}


@pytest.fixture(scope="module")
def history(spark):
    return training.history_of(HRData(spark, scale_dir("sf0.01")))


def test_scoring_without_a_saved_model_names_the_training_job(spark):
    with pytest.raises(LookupError, match="train_attrition_model"):
        scoring.score_workforce(spark, scale_dir("odd"))


def test_feature_sets():
    assert [len(names) for names in training.feature_sets().values()] == [18, 18, 14, 14, 10]
