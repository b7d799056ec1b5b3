"""Small hand-built tables for boundary cases (all values made up for the tests)."""

import datetime as dt

from tillroll.sources.tables import ARTICLES_SCHEMA, CUSTOMERS_SCHEMA, PURCHASES_SCHEMA


def articles_rows(rows):
    """rows: (article_id, index_group_name, section_name)."""
    out = []
    for aid, group, section in rows:
        rec = {f.name: None for f in ARTICLES_SCHEMA.fields}
        rec.update(article_id=aid, index_group_name=group, section_name=section,
                   perceived_colour_value_name="Dark", graphical_appearance_name="Solid",
                   product_group_name="Garment", garment_group_name="Jersey", product_type_name="Top")
        out.append(tuple(rec[f.name] for f in ARTICLES_SCHEMA.fields))
    return out


ARTICLES = articles_rows([(1, "Ladies", "Basics"), (2, "Ladies", "Basics"), (3, "Men", "Basics"),
                          (4, "Men", "Denim"), (5, "Sport", "Denim"), (6, "Sport", "Swim"),
                          (7, "Ladies", None), (8, "Sport", "Swim")])

CUSTOMERS = [("c1", None, 1.0, "ACTIVE", None, 16.0, "p"), ("c2", None, None, None, None, 20.0, "p"),
             ("c3", None, 1.0, "ON-HOLD", None, None, "p"), ("c4", None, None, "ACTIVE", None, 72.0, "p")]

PURCHASES = [("2020-09-03", "c1", 1, 0.01, 1), ("2020-09-04", "c1", 3, 0.02, 2), ("2020-09-05", "c1", 99, 0.09, 1),
             ("2020-09-10", "c1", 4, 0.03, 2), ("2020-09-10", "c1", 4, 0.03, 2), ("2020-09-11", "c1", 2, 0.04, 1),
             ("2020-09-11", "c1", 2, 0.04, 1), ("2020-09-16", "c1", 1, 0.05, 2), ("2020-09-17", "c1", 5, 0.06, 2),
             ("2020-09-01", "c2", 6, 0.02, 1), ("2020-09-15", "c3", 1, 0.02, 1)]


def frames(spark):
    return (spark.createDataFrame(ARTICLES, ARTICLES_SCHEMA), spark.createDataFrame(CUSTOMERS, CUSTOMERS_SCHEMA),
            spark.createDataFrame(PURCHASES, PURCHASES_SCHEMA))


def day(text):
    return dt.date.fromisoformat(text)
