"""The issuer's code lists."""

# Account number shared by cards that belong to no real account.
PLACEHOLDER_ACCOUNT = "0000000000000000"

# Card and statement status. A missing status also means open; every other value means closed.
OPEN_STATUS = "A"
WRITTEN_OFF_STATUS = "Z"

# Card network by system code; all other systems issue private-label cards.
NETWORK_SYSTEMS = {
    "DISC": "6362".split(),
    "MC": "1136 1192 1246 1312 1326 1327 1363 1364 1365 1366 1407 1408 1409 1410 1411 1468 1469 3935".split(),
    "VISA": "3179 3394 3659 3665 3894 3895 3941 4543 5156 5160 5166 5168 5931".split(),
}
PRIVATE_LABEL = "PLCC"

# Write-off class by status reason code; all other codes are "other".
WRITE_OFF_REASONS = {
    "aged": "16 17 19 30 31 32 35 40 54 55 57 58 59 60 61 63 64 65 66 70 80 86 90 97 98".split(),
    "bankrupt": "33 34 67 69 89".split(),
    "fraud": "88".split(),
}

# Authorisation outcome by transaction code; all other codes are "other".
OUTCOME_TRANCODES = {
    "approved": ("MA", "CA", "AP"),
    "declined": ("MD", "CD", "DP"),
    "inquiry": ("AS",),
}

# Transaction codes included in the customer spending profile.
PROFILE_TRANCODES = ("MA", "MD", "MS", "CA", "CD", "CS")

# Numeric country codes: the home country, and the region that the profile treats as domestic.
HOME_COUNTRY = "840"
HOME_REGION = ("840", "124", "316", "581", "583", "584", "585", "630", "850", "882")

# Decision strategy whose authorisations never count as foreign.
FOREIGN_EXEMPT_STRATEGY = "55"

# Entry modes: chip, keyed, card-on-file and contactless are ranked by spend; the online share is computed separately.
RANKED_ENTRY_MODES = ("05", "01", "10", "91")
ONLINE_ENTRY_MODE = "81"

WORLD_TIER = "WRLD"
CRYPTO_CONDITION = "7"

# Claim type by loss type code: cnp is card not present, tnf is true-name fraud.
LOSS_TYPES = {
    "lost_stolen": ("00", "01"),
    "other": ("02", "04", "05"),
    "cnp": ("06",),
    "tnf": ("03",),
}

# Work queues whose cases are not fraud claims.
NON_FRAUD_QUEUES = ("*4", "15")

# Non-monetary change type by transaction code.
CHANGE_CODES = {
    "address": ("7",),
    "email": ("793",),
    "home_phone": ("37",),
    "business_phone": ("56",),
    "rush_card": ("200",),
    "new_card": ("110",),
    "pin": ("42",),
    "maiden_name": ("136",),
    "credit_line": ("9",),
    "birth_date": ("36", "189"),
    "name": ("31", "33"),
    "ssn": ("35", "220"),
}
