"""Retail catalogue reports on small hand-built catalogues, checked against
values worked out by hand or by brute force in Python."""

import decimal

from bizlytics.plans import retail

D = decimal.Decimal


def _finance(spark, rows):
    return spark.createDataFrame(
        rows, "product_id string, listing_price double, sale_price double, discount double, "
              "revenue decimal(20,4)")


def _info(spark, rows):
    return spark.createDataFrame(rows, "product_name string, product_id string, description string")


def test_price_points_groups_raw_price_and_rounds_half_to_even(spark):
    brands = spark.createDataFrame([("a", "X"), ("b", "X"), ("c", "X"), ("d", "Y"), ("e", "Y")],
                                   "product_id string, brand string")
    finance = _finance(spark, [("a", 10.5, None, None, None), ("b", 11.5, None, None, None),
                               ("c", 10.5, None, None, None), ("d", 0.0, None, None, None),
                               ("e", 10.4, None, None, None)])
    got = [tuple(r) for r in retail.price_points(brands, finance).collect()]
    # 11.5 -> 12, 10.5 -> 10 (half to even), 10.4 -> 10 as its own row; price 0 dropped
    assert got == [("X", 12, 1), ("X", 10, 2), ("Y", 10, 1)]


def test_price_tiers_null_price_is_elite_and_null_brand_dropped(spark):
    brands = spark.createDataFrame([("a", "X"), ("b", "X"), ("c", "X"), ("d", None)],
                                   "product_id string, brand string")
    finance = _finance(spark, [("a", 41.99, None, None, D("1")), ("b", 42.0, None, None, D("2")),
                               ("c", None, None, None, D("5")), ("d", 10.0, None, None, D("9"))])
    got = {(r.brand, r.price_category): (r.products, r.total_revenue)
           for r in retail.price_tiers(brands, finance).collect()}
    assert got == {("X", "Elite"): (1, D("5")), ("X", "Average"): (1, D("2")),
                   ("X", "Budget"): (1, D("1"))}


def test_keyword_and_other_medians_match_brute_force(spark):
    descs = ["Running SHOE", "foot pump", "wool hat", None, "hat", "Trainer x", "scarf", "cap"]
    revs = [D(v) for v in ("5", "1", "7", "3", "2", "9", "4", "8")]
    info = _info(spark, [(f"n{i}", f"p{i}", d) for i, d in enumerate(descs)])
    finance = _finance(spark, [(f"p{i}", 1.0, 1.0, 0.0, r) for i, r in enumerate(revs)])

    def lower_median(vals):
        vals = sorted(vals)
        return vals[(len(vals) + 1) // 2 - 1]

    words = ("shoe", "trainer", "foot")
    hits = [r for d, r in zip(descs, revs) if d is not None and any(w in d.lower() for w in words)]
    rest = [r for d, r in zip(descs, revs) if d is not None and not any(w in d.lower() for w in words)]
    k = retail.keyword_median(info, finance).first()
    o = retail.other_median(info, finance).first()
    assert (k.num_footwear_products, k.median_footwear_revenue) == (len(hits), lower_median(hits))
    assert (o.num_clothing_products, o.median_clothing_revenue) == (len(rest), lower_median(rest))


def test_other_median_leaves_out_missing_descriptions_when_nothing_matches(spark):
    info = _info(spark, [("n0", "p0", None), ("n1", "p1", "hat"), ("n2", "p2", "cap")])
    finance = _finance(spark, [("p0", 1.0, 1.0, 0.0, D("1")), ("p1", 1.0, 1.0, 0.0, D("3")),
                               ("p2", 1.0, 1.0, 0.0, D("2"))])
    o = retail.other_median(info, finance, ("shoe",)).first()
    assert (o.num_clothing_products, o.median_clothing_revenue) == (2, D("2"))
    k = retail.keyword_median(info, finance, ("shoe",)).first()
    assert (k.num_footwear_products, k.median_footwear_revenue) == (0, None)


def test_correlation_is_null_for_constant_reviews(spark):
    reviews = spark.createDataFrame([("a", 4.0, 3), ("b", 2.0, 3)],
                                    "product_id string, rating double, reviews bigint")
    finance = _finance(spark, [("a", 1.0, 1.0, 0.0, D("1")), ("b", 1.0, 1.0, 0.0, D("2"))])
    assert retail.review_revenue_correlation(reviews, finance).first()[0] is None


def test_rating_by_length_and_completeness(spark):
    info = _info(spark, [("n0", "p0", "x" * 99), ("n1", "p1", "x" * 150), ("n2", "p2", None),
                         ("n3", "p3", "x" * 199)])
    reviews = spark.createDataFrame([("p0", 4.0, 1), ("p1", 3.0, 1), ("p2", 1.0, 1), ("p3", 2.0, 1)],
                                    "product_id string, rating double, reviews bigint")
    got = [tuple(r) for r in retail.rating_by_length(info, reviews).collect()]
    assert got == [(0, D("4.00")), (100, D("2.50"))]
    finance = _finance(spark, [("p0", 1.0, None, None, None), ("p1", None, None, None, None)])
    traffic = spark.createDataFrame([("p0", None)], "product_id string, last_visited timestamp")
    c = retail.completeness(info, finance, traffic).first()
    assert tuple(c) == (4, 3, 1, 0)


def test_keyword_words_are_literal_text(spark):
    info = _info(spark, [("n0", "p0", "100% cotton"), ("n1", "p1", "1000 cotton"),
                         ("n2", "p2", "snake_case"), ("n3", "p3", "snakeXcase")])
    finance = _finance(spark, [(f"p{i}", 1.0, 1.0, 0.0, D(str(i + 1))) for i in range(4)])
    k = retail.keyword_median(info, finance, ("0%", "e_c")).first()
    assert (k.num_footwear_products, k.median_footwear_revenue) == (2, D("1"))
