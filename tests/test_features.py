"""Split, codes and scaling."""

from pyspark.sql import functions as F

from tarmac.operators import features as feat
from tarmac.operators.splitting import with_split
from tarmac.plans.flights import clean_frame


def test_split_is_fixed_by_key_and_seed(spark):
    df = with_split(spark.range(15000).withColumnRenamed("id", "flight_id"))
    train = df.where(F.col("split") == "train")
    assert train.count() == 10542
    assert train.agg(F.sum("flight_id")).first()[0] == 78973292


def test_codes_rank_by_count_then_text(spark):
    df = spark.createDataFrame([(v,) for v in (2, 2, 10, 10, 7, 7, 7, 1)], "Month int")
    from pyspark.ml.feature import StringIndexer
    model = StringIndexer(inputCol="Month", outputCol="MonthIndx", stringOrderType="frequencyDesc").fit(df)
    assert model.labels == ["7", "10", "2", "1"]


def test_string_index_table_agrees_with_the_indexer(spark, data_dir):
    clean = clean_frame(spark, data_dir)
    table = {(r.column, r.value): r.code for r in feat.string_index_table(clean).collect()}
    indexer = feat.fit_indexer(clean)
    for column, labels in zip(indexer.getInputCols(), indexer.labelsArray):
        for code, value in enumerate(labels):
            assert table[(column, value)] == float(code)


def test_scaling_without_centring(spark):
    df = spark.createDataFrame([(2.0, 5.0), (4.0, 5.0), (6.0, 5.0)], "a double, b double")
    dev = feat.fit_deviations(df, ("a", "b"))
    out = feat.apply_scaling(df, dev).select("a_scaled", "b_scaled").collect()
    assert [tuple(r) for r in out] == [(1.0, 0.0), (2.0, 0.0), (3.0, 0.0)]


def test_vector_keeps_categorical_slots(spark, data_dir):
    clean = clean_frame(spark, data_dir)
    state = feat.fit_feature_state(clean)
    vec = feat.build_vectors(clean, state, "flight_id")
    attrs = vec.schema["features"].metadata["ml_attr"]["attrs"]
    nominal = sorted(a["idx"] for a in attrs.get("nominal", []))
    assert nominal == list(range(7))
    arities = [a for _, _, a in feat.categorical_arities(state.indexer)]
    assert arities == [clean.select(c).distinct().count() for c in
                       ("Month", "DayOfMonth", "DayOfWeek", "UniqueCarrier", "Origin", "Dest", "CRSDepTime")]
