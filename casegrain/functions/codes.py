"""Fixed code dictionaries that turn category text into numbers.

Matching is on the exact stored text: case and surrounding spaces matter.
"""

# Family state of the main applicant, in code order.
FAMILY_STATE_CODES = {
    "SINGLE": 0,
    "MARRIED": 1,
    "DIVORCED": 2,
    "LIVING_WITH_PARTNER": 3,
    "WIDOWED": 4,
}

# Income type of the main applicant, in code order.
INCOME_TYPE_CODES = {
    "SALARIED_GOVT": 0,
    "EMPLOYED": 1,
    "PRIVATE_SECTOR_EMPLOYEE": 2,
    "RETIRED_PENSIONER": 3,
    "SELFEMPLOYED": 4,
    "OTHER": 5,
    "HANDICAPPED_2": 6,
    "HANDICAPPED_3": 7,
}

# Status of a previous application (A is approved), in code order.
APPLICATION_STATUS_CODES = {
    "D": 0,
    "T": 1,
    "A": 2,
    "K": 3,
}

APPROVED_STATUS = "A"
