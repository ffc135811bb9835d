import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import col

from tablewright.plans import preparing, preparing_sql
from tablewright.plans.employees import SCALED, load_distinct_records
from tablewright.preparation import vocabulary
from tablewright.preparation.estimators import (
    IqrCapper,
    LabelEncoder,
    MedianImputer,
    MinMaxScaler,
    ModeImputer,
    OneHotEncoder,
)
from tablewright.preparation.recipe import Preparation
from tablewright.preparation.steps import TextNormalizer
from tablewright.sources.outputs import OutputFolder
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_value_table,
    collect_in_key_order,
    read_csv_folder,
    to_sorted_rows,
)


def fit_and_apply(spark, estimator, data_type, train_values, test_values=None):
    model = estimator.fit(create_value_table(spark, train_values, data_type))
    df = create_value_table(spark, test_values or train_values, data_type)
    return collect_in_key_order(model.transform(df), "value")


def test_median_imputer_interpolates_for_even_count(spark):
    actual = fit_and_apply(spark, MedianImputer(["value"]), "long", [1, 2, 3, 10, None])
    assert actual == [1, 2, 3, 10, 2.5]


def test_mode_imputer_breaks_ties_by_smallest_value(spark):
    values = ["b", "a", "b", "a", "c", None, None, None]
    assert fit_and_apply(spark, ModeImputer(["value"]), "string", values, [None]) == [
        "a"
    ]


def test_iqr_capper_clips_outliers_to_fences(spark):
    actual = fit_and_apply(
        spark, IqrCapper(["value"]), "double", [-100.0, 2.0, 3.0, 4.0, 7.0]
    )
    assert actual == [-1, 2, 3, 4, 7]


def test_min_max_scaler_does_not_clip_and_maps_constant_to_zero(spark):
    scaler = MinMaxScaler(["value"])
    assert fit_and_apply(spark, scaler, "long", [0, 10], [15, None]) == [1.5, None]
    assert fit_and_apply(spark, scaler, "long", [4, 4], [4, 6]) == [0, 2]


@pytest.mark.parametrize("listed_values", [256, 0])
def test_label_codes_follow_sort_order_and_round_trip(
    spark, monkeypatch, listed_values
):
    monkeypatch.setattr(vocabulary, "LISTED_VALUES", listed_values)
    values = ["b", "b", "Z", None, "a"]
    df = create_value_table(spark, values, "string")
    model = LabelEncoder(["value"]).fit(df)
    encoded_df = model.transform(df)
    vocab = model.learned["value"]
    assert_rows(vocab.table(spark), [("Z", 0), ("a", 1), ("b", 2)])
    assert (vocab.code_of("a"), vocab.code_of("A")) == (1, None)
    assert collect_in_key_order(encoded_df, "value") == [2, 2, 0, None, 1]
    assert (
        collect_in_key_order(vocab.decode(encoded_df, col("value"), "name"), "name")
        == values
    )


def test_label_encoder_raises_on_unseen_label(spark):
    with pytest.raises(SparkRuntimeException, match="unknown key: new"):
        fit_and_apply(spark, LabelEncoder(["value"]), "string", ["old"], ["new"])


def test_one_hot_encoder_maps_dropped_unseen_and_null_values_to_zeros(spark):
    model = OneHotEncoder({"value": "Is"}, drop_first=True).fit(
        create_value_table(spark, "bac", "string")
    )
    wide_df = model.spread(
        model.transform(create_value_table(spark, ["a", "b", "c", "d", None], "string"))
    )
    assert wide_df.columns == ["key", "Is_b", "Is_c"]
    assert_rows(wide_df, [(0, 0, 0), (1, 1, 0), (2, 0, 1), (3, 0, 0), (4, 0, 0)])


def test_high_cardinality_column_is_label_encoded_by_join(spark):
    df = spark.range(120_000).selectExpr("id", "format_string('v%06d', id) AS value")
    model = LabelEncoder(["value"]).fit(df)
    assert isinstance(model.learned["value"], vocabulary.StoredVocabulary)
    assert model.transform(df).filter("value = id").count() == 120_000


@pytest.mark.parametrize(
    "job",
    [
        preparing.apply_saved_preparation,
        preparing.encode_named_indicators,
        preparing.stage_shapes,
    ],
)
def test_table_backed_vocabularies_match_reference_sql(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr(vocabulary, "LISTED_VALUES", 0)
    sql = getattr(preparing_sql, job.__name__.upper())
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, sql)


def test_saved_pipeline_produces_named_indicator_columns(spark, tmp_path):
    df = create_value_table(spark, ["qa", "R.D", "QA"], "string")
    encoder = OneHotEncoder({"value": "Dept"}, spread=True)
    Pipeline(stages=[encoder]).fit(df).save(str(tmp_path / "pipeline"))
    encoded_df = PipelineModel.load(str(tmp_path / "pipeline")).transform(df)
    assert encoded_df.columns == ["key", "Dept_QA", "Dept_R.D", "Dept_qa"]
    assert sorted(map(tuple, encoded_df.collect())) == [
        (0, 0, 0, 1),
        (1, 0, 1, 0),
        (2, 1, 0, 0),
    ]


def test_saved_recipe_matches_equivalent_saved_pipeline(spark, awkward_dir, tmp_path):
    df = load_distinct_records(spark, awkward_dir)
    stages = [
        TextNormalizer(SCALED.normalized),
        MedianImputer(SCALED.median_filled),
        ModeImputer(SCALED.mode_filled),
        IqrCapper(SCALED.capped),
        LabelEncoder(SCALED.label_encoded),
        OneHotEncoder(SCALED.one_hot),
        MinMaxScaler(SCALED.scaled),
    ]
    Pipeline(stages=stages).fit(df).save(str(tmp_path / "pipeline"))
    expected_df = PipelineModel.load(str(tmp_path / "pipeline")).transform(df)
    output = OutputFolder(spark, str(tmp_path))
    SCALED.fit(df).save(output)
    assert_rows(Preparation.load(output).transform(df), to_sorted_rows(expected_df))


@pytest.mark.parametrize(
    "job",
    [
        preparing.prepare_scaled,
        preparing.prepare_model_ready,
        preparing.prepare_from_csv,
    ],
)
def test_rerun_overwrites_prepared_csv(spark, barren_dir, awkward_dir, tmp_path, job):
    (tmp_path / "notes.txt").write_text("not the job's")
    job(spark, barren_dir, str(tmp_path))
    prepared_df = job(spark, awkward_dir, str(tmp_path))
    header, rows = read_csv_folder(tmp_path / "prepared")
    expected = [
        [*row[1:7], *row.dept_flags, *row.city_flags] for row in prepared_df.collect()
    ]
    assert sorted([float(cell) for cell in row] for row in rows) == sorted(expected)
    assert header[:6] == prepared_df.columns[1:7]
    assert {'Dept_Studio "North"', "City_Évrelune"} < set(header)
    assert (tmp_path / "notes.txt").exists()


def test_employees_with_unseen_gender_are_quarantined_once(
    spark, awkward_dir, tmp_path
):
    preparing.apply_saved_preparation(spark, awkward_dir, str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_rows(quarantine_df.select("employee_id", "gender"), [(103, "male")])
