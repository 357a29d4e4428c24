"""Species catalog of particulate-matter composition.

Every job identifies a species by its numeric parameter id. The tables below
map the 47 catalog ids to a family, an engine column name, the label used in
exchanged CSV files and, for organic/elemental carbon, the priority of the
measurement method. Anything outside the catalog (gases, weather) is ignored by
the species columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# PM size fractions: parameter id -> (column, file label).
PM = {23: ("pm10", "PM10"), 24: ("pm25", "PM25")}

# Water-soluble ions: parameter id -> (column, file label).
IONS = {
    1: ("ca_ion", "Ca2+"),
    2: ("mg_ion", "Mg2+"),
    3: ("k_ion", "K+"),
    4: ("nh4", "NH4+"),
    5: ("na_ion", "Na+"),
    6: ("so4", "SO42-"),
    7: ("no3", "NO3-"),
    9: ("cl", "Cl-"),
}

# Organic and elemental carbon channels: parameter id -> (species column,
# method label, method priority). 1 is preferred: thermal-optical
# transmittance, then reflectance, then optical, then the uncorrected
# channel. Note that the uncorrected pair is reversed: 578 is OC, 577 is EC.
CARBON = {
    15: ("oc", "OC_trans", 1),
    16: ("ec", "EC_trans", 1),
    555: ("oc", "OC_refl", 2),
    556: ("ec", "EC_refl", 2),
    17: ("oc", "OC_optics", 3),
    18: ("ec", "EC_optics", 3),
    578: ("oc", "OC_raw", 4),
    577: ("ec", "EC_raw", 4),
}

# Trace elements (ng/m3 at the source): parameter id -> element symbol as
# written in exchanged files. "TI" is the files' spelling of thallium (Tl).
ELEMENTS = {
    29: "Pb", 30: "Se", 31: "Hg", 32: "Cr", 33: "Cd", 34: "Zn", 35: "Cu",
    36: "Ni", 37: "Fe", 38: "Mn", 39: "Ti", 40: "Sb", 41: "Sn", 42: "V",
    43: "Ba", 44: "As", 45: "Ca", 46: "K", 47: "Co", 48: "Mo", 49: "Ag",
    50: "Sc", 51: "TI", 52: "Pd", 53: "Br", 54: "Te", 55: "Ga", 56: "Cs",
    64: "Si",
}


def element_column(pid: int) -> str:
    """Engine column of an element: ``el_`` plus the lower-case symbol."""
    symbol = ELEMENTS[pid]
    return "el_tl" if symbol == "TI" else "el_" + symbol.lower()


ELEMENT_COLUMNS = {pid: element_column(pid) for pid in ELEMENTS}

# Carbon method ids in priority order for each species.
OC_METHODS = [pid for pid, (col, _, _) in sorted(CARBON.items(), key=lambda kv: kv[1][2]) if col == "oc"]
EC_METHODS = [pid for pid, (col, _, _) in sorted(CARBON.items(), key=lambda kv: kv[1][2]) if col == "ec"]

CATALOG_IDS = sorted([*PM, *IONS, *CARBON, *ELEMENTS])

PM_COLUMNS = ["pm10", "pm25"]
# Ion columns in the order of the per-station series layout.
ION_COLUMNS = ["cl", "no3", "so4", "ca_ion", "na_ion", "k_ion", "nh4", "mg_ion"]
CARBON_COLUMNS = ["oc", "ec"]

# Element symbols in the column order of the per-station series layout.
SERIES_ELEMENT_ORDER = [
    "Hg", "Br", "As", "Si", "Se", "Te", "V", "Ca", "Ti", "Ba", "Sc", "Pd", "Co",
    "Mo", "K", "Fe", "Pb", "TI", "Cu", "Cr", "Cs", "Ag", "Zn", "Sb", "Sn", "Mn",
    "Cd", "Ni", "Ga",
]
_SYMBOL_TO_PID = {sym: pid for pid, sym in ELEMENTS.items()}
ELEMENT_SERIES_COLUMNS = [ELEMENT_COLUMNS[_SYMBOL_TO_PID[s]] for s in SERIES_ELEMENT_ORDER]

# The 41 species columns of the wide station-hour series, in layout order.
SPECIES_COLUMNS = PM_COLUMNS + ION_COLUMNS + CARBON_COLUMNS + ELEMENT_SERIES_COLUMNS

# Twelve PM, ion and carbon columns used by correlation, fits and box plots.
MAJOR_COLUMNS = PM_COLUMNS + ION_COLUMNS + CARBON_COLUMNS

# Labels of the per-station series files (headerless CSV, 45 fields).
SERIES_FILE_LABELS = (
    ["time", "stationcode", "longitude", "latitude", "PM10", "PM25"]
    + ["Cl-", "NO3-", "SO42-", "Ca2+", "Na+", "K+", "NH4+", "Mg2+", "OC", "EC"]
    + SERIES_ELEMENT_ORDER
)

# File label -> engine column, for reading files by their own header.
LABEL_TO_COLUMN = {
    **{label: col for col, label in PM.values()},
    **{label: col for col, label in IONS.values()},
    "OC": "oc",
    "EC": "ec",
    **{sym: ELEMENT_COLUMNS[pid] for pid, sym in ELEMENTS.items()},
}
COLUMN_TO_LABEL = {col: label for label, col in LABEL_TO_COLUMN.items()}

# Species column -> parameter id for the single-id species.
SINGLE_ID_COLUMNS = {
    **{pid: col for pid, (col, _) in PM.items()},
    **{pid: col for pid, (col, _) in IONS.items()},
    **ELEMENT_COLUMNS,
}

FAMILY_IDS = {
    "pm": sorted(PM),
    "ion": sorted(IONS),
    "carbon": sorted(CARBON),
    "element": sorted(ELEMENTS),
}

MISSING_SENTINEL = -999.0


def family_of(pid: int) -> str:
    for family, ids in FAMILY_IDS.items():
        if pid in ids:
            return family
    raise KeyError(pid)


def column_of(pid: int) -> str:
    if pid in CARBON:
        return CARBON[pid][0]
    return SINGLE_ID_COLUMNS[pid]


def priority_of(pid: int) -> int | None:
    return CARBON[pid][2] if pid in CARBON else None


def label_of(pid: int) -> str:
    if pid in PM:
        return PM[pid][1]
    if pid in IONS:
        return IONS[pid][1]
    if pid in CARBON:
        return CARBON[pid][1]
    return ELEMENTS[pid]


CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("parameterid", T.IntegerType(), False),
        T.StructField("family", T.StringType(), False),
        T.StructField("label", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("priority", T.IntegerType(), True),
    ]
)


def catalog_frame(spark: SparkSession) -> DataFrame:
    """The 47-row catalog as a DataFrame (fixed size, safe to broadcast)."""
    rows = [(pid, family_of(pid), label_of(pid), column_of(pid), priority_of(pid)) for pid in CATALOG_IDS]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)
