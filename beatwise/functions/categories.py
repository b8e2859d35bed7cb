"""Crime category sets used by the analyses.

Categories are matched as exact text: case, surrounding spaces and Unicode
form all matter, because that is how the published monthly files label them.
"""

from __future__ import annotations

# The five categories counted as violent crime in the trend analysis. Two of
# them only exist before the 2013-05 change of the category list.
VIOLENT = (
    "Public disorder and weapons",
    "Criminal damage and arson",
    "Violent crime",
    "Possession of weapons",
    "Violence and sexual offences",
)

# The categories counted as weapons ("firearms") incidents.
WEAPONS = ("Public disorder and weapons", "Possession of weapons")

# The category counted as drug offences.
DRUGS = ("Drugs",)

# Every category name the source has ever published, before and after 2013-05.
PUBLISHED = (
    "Anti-social behaviour",
    "Bicycle theft",
    "Burglary",
    "Criminal damage and arson",
    "Drugs",
    "Other crime",
    "Other theft",
    "Possession of weapons",
    "Public disorder and weapons",
    "Public order",
    "Robbery",
    "Shoplifting",
    "Theft from the person",
    "Vehicle crime",
    "Violence and sexual offences",
    "Violent crime",
)

# The categories of the current list (after 2013-05), in the order used for
# the category correlation matrix.
CURRENT = (
    "Anti-social behaviour",
    "Bicycle theft",
    "Burglary",
    "Criminal damage and arson",
    "Drugs",
    "Other theft",
    "Possession of weapons",
    "Public order",
    "Robbery",
    "Shoplifting",
    "Theft from the person",
    "Vehicle crime",
    "Violence and sexual offences",
    "Other crime",
)

# Category groups that stay comparable across the 2013 list change, keyed by
# lower-cased category name. Categories not listed form their own group.
HARMONISED_GROUPS = {
    "violent crime": "violence",
    "violence and sexual offences": "violence",
    "public disorder and weapons": "public order and weapons",
    "public order": "public order and weapons",
    "possession of weapons": "public order and weapons",
}

# First and last month of the published series.
FIRST_MONTH = "2010-12"
LAST_MONTH = "2018-09"

# Text of the header lines that merged files carry as data rows.
INCIDENT_HEADER_CRIME_ID = "Crime ID"
INCIDENT_HEADER_MONTH = "Month"
POSTCODE_HEADER = "Postcode"
