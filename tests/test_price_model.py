from autolot.operators import ml


def test_more_models_than_the_least_number_of_bins(spark):
    rows = [(f"model {i % 700}", "sedan", "us", "used", "here", 2000.0 + i % 20, 1000.0 * (i % 9), 9.0 + i % 20 / 10) for i in range(1400)]
    train = spark.createDataFrame(rows, [*ml.CATEGORICAL, "year", "km", "label"])
    model = ml.fit_price_model(train, max_iter=2)
    asked = spark.createDataFrame([("model 699", "sedan", "us", "used", "here", 2019.0, 0.0), ("unseen", "sedan", "us", "used", "here", 2019.0, 0.0)], [*ml.CATEGORICAL, "year", "km"])
    assert all(9 <= r.prediction <= 11 for r in model.transform(asked).collect())
