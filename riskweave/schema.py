"""Column lists, output schemas and scoring defaults shared by all modules."""

from __future__ import annotations

from pyspark.sql import types as T

# Count and code columns that cleaning parses leniently into INT.
LENIENT_INT_COLUMNS = (
    "nkill", "nwound", "nperps", "nperpcap", "property", "weaptype1",
    "weapsubtype1", "attacktype1", "targtype1", "nreleased",
)

# Parsed columns whose nulls cleaning replaces with 0.
ZERO_FILL_COLUMNS = ("nkill", "nwound", "nperps", "property")

# Free-text columns removed from the cleaned table.
FREE_TEXT_COLUMNS = (
    "summary", "addnotes", "scite1", "scite2", "scite3",
    "motive", "propcomment", "weapdetail",
)

# Raw columns the index reads; cleaning never drops them as empty.
INDEX_INPUT_COLUMNS = (
    "country_txt", "iyear", "nkill", "nwound", "success", "suicide",
    "attacktype1_txt", "targtype1_txt", "weaptype1_txt", "region_txt", "property",
)

# Columns parsed digits-only by the index (anything else counts as 0).
DIGIT_COUNT_COLUMNS = ("iyear", "nkill", "nwound", "success", "suicide")

# Label written for a missing country, attack, target, weapon or region.
UNKNOWN = "Unknown"

# Component weights of the safety index: incidents, killed, wounded, success ratio.
DEFAULT_WEIGHTS = (30.0, 40.0, 20.0, 10.0)

# Band thresholds: above 75 Low, above 50 Moderate, above 25 High, else Critical.
DEFAULT_THRESHOLDS = (75.0, 50.0, 25.0)

# Risk bands from safest to least safe.
RISK_LEVELS = ("Low", "Moderate", "High", "Critical")

# Stored colour of each band.
RISK_COLORS = {
    "Critical": "#FF0000",
    "High": "#FFA500",
    "Moderate": "#FFFF00",
    "Low": "#008000",
}

# View names accepted by the dashboard filter.
VIEW_LEVELS = ("All",) + RISK_LEVELS

CANONICAL_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("nkill", T.IntegerType()),
    T.StructField("nwound", T.IntegerType()),
    T.StructField("success", T.IntegerType()),
    T.StructField("suicide", T.IntegerType()),
    T.StructField("attackType", T.StringType()),
    T.StructField("targetType", T.StringType()),
    T.StructField("weaponType", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("propertyDamage", T.IntegerType()),
])

TOTAL_COLUMNS = (
    "totalIncidents", "totalKilled", "totalWounded",
    "successfulAttacks", "suicideAttacks", "propertyDamage",
)

INDEX_COLUMNS = (
    "country", "safetyIndex", "riskLevel", "colorCode", "totalIncidents",
    "totalKilled", "totalWounded", "casualties", "attackSuccessRate",
    "successfulAttacks", "suicideAttacks", "propertyDamage",
)

INDEX_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("safetyIndex", T.DoubleType()),
    T.StructField("riskLevel", T.StringType()),
    T.StructField("colorCode", T.StringType()),
    T.StructField("totalIncidents", T.LongType()),
    T.StructField("totalKilled", T.LongType()),
    T.StructField("totalWounded", T.LongType()),
    T.StructField("casualties", T.LongType()),
    T.StructField("attackSuccessRate", T.DoubleType()),
    T.StructField("successfulAttacks", T.LongType()),
    T.StructField("suicideAttacks", T.LongType()),
    T.StructField("propertyDamage", T.LongType()),
])

SUMMARY_TABLE_COLUMNS = (
    "country", "safetyIndex", "riskLevel", "totalIncidents",
    "totalKilled", "totalWounded", "casualties", "attackSuccessRate",
)

MAP_COLUMNS = (
    "iso_alpha", "country", "safetyIndex", "riskLevel", "totalIncidents",
    "totalKilled", "totalWounded", "casualties",
)

# The 22 incident columns an exported CSV file may carry, in output order.
EXPORT_COLUMNS = (
    "eventid", "iyear", "imonth", "iday", "country_txt", "region_txt",
    "success", "suicide", "attacktype1", "attacktype1_txt", "targtype1",
    "targtype1_txt", "weaptype1", "weapsubtype1", "weaptype1_txt", "nkill",
    "nwound", "property", "nperps", "nperpcap", "nreleased", "summary",
)

# Columns of the raw incident table, in table order.
RAW_INCIDENT_COLUMNS = (
    "eventid", "iyear", "imonth", "iday", "extended", "country", "country_txt",
    "region", "region_txt", "provstate", "city", "latitude", "longitude",
    "success", "suicide", "attacktype1", "attacktype1_txt", "targtype1",
    "targtype1_txt", "target1", "gname", "weaptype1", "weaptype1_txt",
    "weapsubtype1", "weapsubtype1_txt", "nperps", "nperpcap", "nkill", "nwound",
    "property", "propextent_txt", "propvalue", "nreleased", "resolution",
    "summary", "motive", "addnotes", "propcomment", "weapdetail", "scite1",
    "scite2", "scite3", "dbsource", "reported_at", "received_at",
)
RAW_TIMESTAMP_COLUMNS = ("reported_at", "received_at")
