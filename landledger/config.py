"""Domain constants of the land-use model's outputs.

These are the values the reports depend on; they are plain data so a caller
can pass other values where a function takes them as arguments.
"""

# The model's base year: it never has an output folder of its own, and the
# first file of a series supplies its values.
BASE_YEAR = 2010

# Sector of each GHG file stem, as the sector totals and facts label it.
GHG_SECTOR_FILES = {
    "GHG_emissions_separate_agricultural_landuse": "Agricultural Landuse",
    "GHG_emissions_separate_agricultural_management": "Agricultural Management",
    "GHG_emissions_separate_no_ag_reduction": "Non-Agricultural Landuse",
    "GHG_emissions_separate_transition_penalty": "Transition Penalty",
}

AG_LANDUSE = "Agricultural Landuse"
AG_MANAGEMENT = "Agricultural Management"
NON_AG_LANDUSE = "Non-Agricultural Landuse"
TRANSITION_PENALTY = "Transition Penalty"
NET_EMISSION = "Net emission"

# File category rules, tried in this order against the start of the file name
# (case-sensitive regular expressions); the first match names the category.
CATEGORY_RULES = [
    ("dvar", ["ag", "non_ag"]),
    ("ammap", ["ammap"]),
    ("GHG", ["GHG"]),
    ("lumap", ["lumap"]),
    ("lmmap", ["lmmap"]),
    ("water", ["water"]),
    ("lumap_separate", [r"(Non-)?Agriculture Landuse_\d{2}"]),
    ("cross_table", ["crosstab", "switches"]),
    ("quantity", ["quantity"]),
    ("revenue", ["revenue"]),
    ("cost", ["cost"]),
]

# Time stamp that a run appends to base names; greedy, so it needs two digits
# after the year and '_2030' alone stays.
TIMESTAMP_PATTERN = r"_\d{4}.*\d{2}"

# Base names of the inputs the reports read.
QUANTITY_FILE = "quantity_comparison"
LUMAP_CROSSTAB = "crosstab-lumap"
LMMAP_CROSSTAB = "crosstab-lmmap"
SWITCHES_PREFIX = "switches-amstat"
GHG_SEPARATE_PREFIX = "GHG_emissions_separate"
REVENUE_FILE = "revenue_agricultural_commodity"
COST_FILE = "cost_agricultural_commodity"
WATER_FILE = "water_demand_vs_limit"

# Row/column headers of the management switch tables.
AREA_PRIOR_HEADER = "Area prior [ km2 ]"
AREA_AFTER_HEADER = "Area after [ km2 ]"

# Irrigation state labels of the land-management cross-tab.
IRRIGATION_LABELS = {"0": "Dry", "1": "Irrigated"}

# Money breakdowns: report dimension name and the fact column behind it.
MONEY_DIMENSIONS = [
    ("Irrigation", "irrigation"),
    ("Source", "source"),
    ("Source_type", "source_type"),
    ("Type", "type"),
    ("crop_lvstk", "crop_lvstk"),
]

# Labels the stored margins of cross-tabs carry.
MARGIN_ROW_LABELS = ["SUM", "Total", "All"]
MARGIN_COLUMN_SUFFIXES = ["SUM", "Total [km2]", "All"]

# Expected number of header lines per cross-tab category.
HEADER_DEPTH = {"revenue": 2, "cost": 2, "GHG": 3, "cross_table": 1}

# Settings keys of a run and the type each is read as.
SETTINGS_COLUMNS = [
    ("objective", "string"),
    ("resfactor", "int"),
    ("ghg_target_mt", "double"),
    ("water_limits", "string"),
    ("solver_threads", "int"),
    ("years", "string"),
]

# Largest estimated (stored, compressed) size of a lookup that may be
# broadcast to every task.
MAX_LOOKUP_BYTES = 8 * 1024 * 1024

# Largest estimated size of the file selection broadcast to the tasks that
# scan cells or lines: the estimate is the listing's stored size, so the
# selection itself is far smaller, and in memory at most some 100 MB.
MAX_BROADCAST_SELECTION_BYTES = 16 * 1024 * 1024

# Larger listings are counted: up to this many selected files (some 100 bytes
# each in memory) are broadcast. That is far cheaper than to shuffle their cells.
MAX_BROADCAST_SELECTION_ROWS = 3_000_000
