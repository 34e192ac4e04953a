"""Check that column pruning applies to tables scanned repeatedly during training."""

from cohortlab.models.validation import CrossValidation
from cohortlab.operators.features import REGRESSOR
from cohortlab.plans import modelling
from tests.support import (
    copy_data_dir_with_overrides,
    make_person_record,
    physical_plan,
)


def test_split_and_fold_scans_use_column_pruning(spark, small_data, tmp_path):
    # Synthetic person records.
    people = [make_person_record(i, age=str(30 + i)) for i in range(40)]
    data_dir = copy_data_dir_with_overrides(small_data, tmp_path, people=people)
    split_df = modelling._prepare_model_splits(spark, data_dir, REGRESSOR)
    assert "ReadSchema: struct<split_name:string>" in physical_plan(
        split_df.select("split_name")
    )
    folds_df = CrossValidation.of_train_rows(split_df, REGRESSOR, "record_id")._rows
    assert "ReadSchema: struct<log_worth:double>" in physical_plan(
        folds_df.select("log_worth")
    )
    assert (split_df.count(), folds_df.count()) == (40, 28)
