"""Value lists and rule presets of the brewery listing domain."""

from __future__ import annotations

from tapline.functions.rules import (
    alias_exact, alias_ignore_case, extract_pattern, fill_null, restrict_domain,
)

# Spellings of Brazil that the standardizing preset maps, compared in lower case.
BRAZIL_ALIASES = ["br", "brasil", "brazil"]
BRAZIL = "Brazil"

# Brewery types the standardizing preset keeps; anything else becomes UNKNOWN_TYPE_PT.
KEPT_TYPES = ["micro", "nano", "regional", "brewpub"]
UNKNOWN_TYPE_PT = "desconhecido"

# Brewery types the quality rule accepts (the API's domain).
ACCEPTED_TYPES = [
    "micro", "nano", "regional", "brewpub", "large", "planning", "bar", "contract",
    "proprietor", "closed", "unknown",
]

# Defaults and spellings of the silver cleaning preset.
UNKNOWN_TYPE = "unknown"
UNITED_STATES = "United States"
UNITED_STATES_ALIASES = ["US", "USA", "United States"]
# Two ASCII capitals; UNIX_LINES mode (?d) lets "$" match before a final "\n"
# only, so "SP\n" keeps "SP" while "SP\r" is not a code.
STATE_CODE_PATTERN = "(?d)^[A-Z]{2}$"

# Standardizing preset: Brazil alias ignoring case, then brewery type restriction.
STANDARDIZE_RULES = [
    alias_ignore_case("country", BRAZIL_ALIASES, BRAZIL),
    restrict_domain("brewery_type", KEPT_TYPES, UNKNOWN_TYPE_PT),
]

# Silver preset: fill type, extract state code, fill country, alias United States.
SILVER_RULES = [
    fill_null("brewery_type", UNKNOWN_TYPE),
    extract_pattern("state", STATE_CODE_PATTERN),
    fill_null("country", UNITED_STATES),
    alias_exact("country", UNITED_STATES_ALIASES, UNITED_STATES),
]

# Placeholder listing that stands in for an empty extract.
PLACEHOLDER_LISTING = {
    "id": "0000", "name": "Dummy", "brewery_type": "dummy", "country": "Dummyland",
}
