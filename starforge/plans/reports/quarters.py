"""Quarterly release summary, built only from the gold views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.text import is_link
from starforge.operators.joins import lookup_join
from starforge.plans.star.loads import FILM_KEY
from starforge.plans.star.views import view_name
from starforge.sources.tables import create_small_df
from starforge.sources.warehouse import Warehouse

QUARTER_KEY = ["year", "quarter"]
SUMMARY_SCHEMA = (
    "year int, quarter int, releases bigint, with_poster bigint, actors bigint, genres bigint, "
    "top_actor string, top_genre string"
)


def build_quarterly_summary(warehouse: Warehouse) -> DataFrame:
    """Return release, actor and genre counts per calendar quarter, with the top actor and genre."""
    spark = warehouse.spark

    def read_view(name: str) -> DataFrame:
        return spark.table(view_name(warehouse, name))

    def aggregate_dimension(films: DataFrame, dimension: str) -> DataFrame:
        key, label = f"sk_{dimension}", dimension.title()
        counts = (
            films.join(read_view(f"Film {label} Link"), FILM_KEY)
            .groupBy(*QUARTER_KEY, key)
            .count()
        )
        top_name = F.min(
            F.struct(-F.col("count"), F.col(f"{label} Name").alias("name"))
        )["name"]
        return (
            lookup_join(counts, read_view(f"{label} Dimension"), [key])
            .groupBy(QUARTER_KEY)
            .agg(
                F.count("*").alias(f"{dimension}s"), top_name.alias(f"top_{dimension}")
            )
        )

    date_dim = read_view("Calendar Dimension").select("sk_date", *QUARTER_KEY)
    totals = empty_df = create_small_df(spark, [], SUMMARY_SCHEMA)
    if spark.catalog.tableExists(view_name(warehouse, "Release Facts")):
        films = read_view("Release Facts").join(F.broadcast(date_dim), "sk_date")
        totals = (
            films.join(read_view("Film Dimension"), FILM_KEY)
            .groupBy(QUARTER_KEY)
            .agg(
                F.sum("Release Count").alias("releases"),
                F.count_if(is_link("Poster URL")).alias("with_poster"),
            )
            .join(aggregate_dimension(films, "actor"), QUARTER_KEY, "left")
            .join(aggregate_dimension(films, "genre"), QUARTER_KEY, "left")
        )
    quarters = date_dim.select(QUARTER_KEY).distinct()
    return quarters.join(totals, QUARTER_KEY, "left").fillna(0).select(empty_df.columns)
