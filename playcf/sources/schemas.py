"""Declared schemas of the tables the library reads and writes.

Reading with a declared schema, rather than inferring one, keeps jobs stable
when an upstream writer changes a type, and lets a streaming read start before
any file exists.
"""

from pyspark.sql import types as T

# Daily usage statistics, one row per device, game and day (as delivered).
PLAY_LOG = T.StructType(
    [
        T.StructField("onlyid", T.StringType()),
        T.StructField("packagename", T.StringType()),
        T.StructField("playtime_sum", T.LongType()),
        T.StructField("open_number", T.LongType()),
        T.StructField("ymd", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

# Working columns of the usage log after projection.
USAGE = T.StructType(
    [
        T.StructField("userid", T.StringType()),
        T.StructField("itemid", T.StringType()),
        T.StructField("playtime", T.LongType()),
        T.StructField("opens", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)

# Preference feed with revisions.
USER_PREFS = T.StructType(
    [
        T.StructField("userid", T.StringType()),
        T.StructField("itemid", T.StringType()),
        T.StructField("pref", T.DoubleType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# One preference per (userid, itemid).
PREFERENCES = T.StructType(
    [
        T.StructField("userid", T.StringType()),
        T.StructField("itemid", T.StringType()),
        T.StructField("pref", T.DoubleType()),
    ]
)

# Item-to-item similarity, one row per ordered pair.
SIMILARITIES = T.StructType(
    [
        T.StructField("itemid1", T.StringType()),
        T.StructField("itemid2", T.StringType()),
        T.StructField("similar", T.DoubleType()),
    ]
)

# Recommendation records as kept in the store.
RECOMMENDATIONS = T.StructType(
    [
        T.StructField("recommid", T.StringType()),
        T.StructField("userid", T.StringType()),
        T.StructField("itemid", T.StringType()),
        T.StructField("pref", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

# 2x2 contingency counts of item pairs.
LLR_COUNTS = T.StructType(
    [
        T.StructField("pair_id", T.LongType()),
        T.StructField("k11", T.LongType()),
        T.StructField("k12", T.LongType()),
        T.StructField("k21", T.LongType()),
        T.StructField("k22", T.LongType()),
    ]
)

# Table name -> declared schema, for the folder-of-tables reader.
TABLES = {
    "play_log": PLAY_LOG,
    "user_prefs": USER_PREFS,
    "item_links": SIMILARITIES,
    "user_recs": RECOMMENDATIONS,
    "rec_updates": RECOMMENDATIONS,
    "llr_counts": LLR_COUNTS,
}
