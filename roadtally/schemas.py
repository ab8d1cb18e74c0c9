"""Column layouts of the raw files and of the derived tables."""

from __future__ import annotations

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

# Fixed all-text layouts of the four national raw files, in file order.
CARACT_COLUMNS = ("num_acc", "jour", "mois", "an", "hrmn", "lum", "dep", "com",
                  "agg", "int", "atm", "col", "adr", "lat", "long")
VEHICULES_COLUMNS = ("num_acc", "id_vehicule", "num_veh", "senc", "catv", "obs",
                     "obsm", "choc", "manv", "motor", "occutc")
USAGERS_COLUMNS = ("num_acc", "id_usager", "id_vehicule", "num_veh", "place",
                   "catu", "grav", "sexe", "an_nais", "trajet", "secu1", "secu2",
                   "secu3", "locp", "actp", "etatp")
LIEUX_COLUMNS = ("num_acc", "catr", "voie", "v1", "v2", "circ", "nbv", "vosp",
                 "prof", "pr", "pr1", "plan", "lartpc", "larrout", "surf",
                 "infra", "situ", "vma")

RAW_TABLES = {
    "caract": CARACT_COLUMNS,
    "vehicules": VEHICULES_COLUMNS,
    "usagers": USAGERS_COLUMNS,
    "lieux": LIEUX_COLUMNS,
}


def text_schema(columns) -> StructType:
    """A nullable all-text schema for the given column names."""
    return StructType([StructField(c, StringType(), True) for c in columns])


# Commune-month summary as the batch job writes it (mois is the folder).
SUMMARY_MEASURES = ("nbr_accidents", "nbr_vehicules", "nb_hommes", "nb_femmes")
SUMMARY_SCHEMA = StructType([
    StructField("mois", StringType(), True),
    StructField("com_insee", StringType(), True),
    StructField("nbr_accidents", LongType(), True),
    StructField("nbr_vehicules", LongType(), True),
    StructField("nb_hommes", LongType(), True),
    StructField("nb_femmes", LongType(), True),
    StructField("grav_moyenne", DoubleType(), True),
])

# Boundary features: GeoJSON geometry with its coordinates kept as JSON text.
GEOMETRY_TYPE = StructType([
    StructField("type", StringType(), True),
    StructField("coordinates", StringType(), True),
])
