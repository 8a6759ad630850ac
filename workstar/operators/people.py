"""Find records of one person despite typing errors in name or birth date.

Records match if at most two single-character edits turn one text into the other.  No two
texts are compared: each gives keys for everything that up to two edits can leave of it, and
the keys are built so that all texts of a key match its hub.  Linking every text to the hub is
therefore enough to connect all that belong together, and a name that thousands share costs
thousands of links, not millions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workstar.operators.components import components
from workstar.session import stored


def person_text(name: str, birth_date: str) -> Column:
    """What records are compared by: the tidy name in lower case and the birth date."""
    tidy = F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))
    return F.concat(tidy, F.lit("|"), F.date_format(birth_date, "yyyy-MM-dd"))


def _shortened(texts: DataFrame) -> DataFrame:
    """node, i, j and the hash ``rest`` of what each text leaves without its characters i and j, counted from 1.

    With i = j only one character is gone, with 0 none.
    """
    size = F.char_length("text")
    cut = (texts.select("node", "text", F.explode(F.sequence(F.lit(0), size)).alias("i"))
           .select("node", "text", "i", F.explode(F.sequence("i", F.when(F.col("i") == 0, 0).otherwise(size))).alias("j")))
    i, j = F.col("i"), F.col("j")
    rest = F.concat(F.substring("text", F.lit(1), i - 1), F.substring("text", i + 1, j - i - 1),
                    F.substring("text", j + 1, size))
    return cut.select("node", "i", "j", F.xxhash64(rest).alias("rest"))


def _edit_keys(i: Column, j: Column) -> Column:
    """Keys (kind, first, second, hub) of a shortened text among those with the same rest.

    Texts that are no hub of a key match its hubs, but not each other.

    one   without one character or none: any two are at most two edits apart
    two   without two characters at the same places: they differ in these only
    gone  without two characters, and as hub the text that is left
    sub   without two characters, one of them replaced in the hub, which lacks it at that place
    """
    def key(kind: str, hub: bool, first=F.lit(0), second=F.lit(0)) -> Column:
        return F.struct(F.lit(kind).alias("kind"), first.alias("first"), second.alias("second"), F.lit(hub).alias("hub"))

    return (F.when(i == 0, F.array(key("one", True), key("gone", True)))
            .when(i == j, F.array(key("one", True), key("sub", True, i)))
            .otherwise(F.array(key("two", True, i, j), key("gone", False), key("sub", False, i), key("sub", False, j - 1))))


def same_people(records: DataFrame, id_col: str, text: Column) -> DataFrame:
    """id, person_id and records of everyone with at least two records.

    Matches carry over from record to record; person_id is the smallest id.  Records without a text match
    nothing.  The number of shortened texts grows with the square of a text's length.
    """
    given = stored(records.select(F.col(id_col).alias("id"), text.alias("text")).filter("length(text) > 1"), "people")
    # equal texts are one node, named after their smallest id
    nodes = stored(given.groupBy("text").agg(F.min("id").alias("node")), "people-texts")
    # Most rests come from one text alone and end here.  The keys of the others need no further shuffle,
    # as texts with a common key have a common rest.
    same_rest = Window.partitionBy("rest")
    # a small table grows a few hundred times here, so many tasks share it
    spread = nodes.repartition(int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")), "node")
    met = (_shortened(spread).withColumn("low", F.min("node").over(same_rest)).withColumn("high", F.max("node").over(same_rest))
           .filter("low < high"))
    keys = met.select("rest", "node", F.explode(_edit_keys(F.col("i"), F.col("j"))).alias("k")).select("rest", "node", "k.*")
    hub = F.min(F.when(F.col("hub"), F.col("node"))).over(Window.partitionBy("rest", "kind", "first", "second"))
    links = stored(keys.select(F.col("node").alias("a"), hub.alias("b")).filter("a <> b").distinct(), "people-links")
    found = components(links).withColumnRenamed("component", "person_id")
    people = given.join(nodes, "text").join(found, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce("person_id", "node").alias("person_id"))
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("records")).filter("records > 1")
    return people.join(sizes, "person_id").select(id_col, "person_id", "records")
