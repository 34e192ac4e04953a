"""Country lookup table, either supplied by the caller or built in."""

from pyspark.sql import DataFrame, SparkSession

from cohortlab.sources import schemas
from cohortlab.sources.tables import read_path, create_small_table

# Countries commonly found in people datasets, by continent, with their ISO 3166 codes.
COUNTRIES_BY_CONTINENT = {
    "North America": {
        "United States": "USA",
        "Canada": "CAN",
        "Mexico": "MEX",
    },
    "South America": {
        "Brazil": "BRA",
        "Colombia": "COL",
        "Chile": "CHL",
        "Argentina": "ARG",
        "Venezuela": "VEN",
        "Peru": "PER",
    },
    "Europe": {
        "United Kingdom": "GBR",
        "Germany": "DEU",
        "France": "FRA",
        "Italy": "ITA",
        "Switzerland": "CHE",
        "Sweden": "SWE",
        "Spain": "ESP",
        "Netherlands": "NLD",
        "Russia": "RUS",
        "Norway": "NOR",
        "Denmark": "DNK",
        "Austria": "AUT",
        "Belgium": "BEL",
        "Finland": "FIN",
        "Ireland": "IRL",
        "Portugal": "PRT",
        "Poland": "POL",
        "Czech Republic": "CZE",
        "Greece": "GRC",
        "Hungary": "HUN",
        "Romania": "ROU",
        "Ukraine": "UKR",
        "Turkey": "TUR",
    },
    "Asia": {
        "China": "CHN",
        "India": "IND",
        "Japan": "JPN",
        "Hong Kong": "HKG",
        "Singapore": "SGP",
        "South Korea": "KOR",
        "Taiwan": "TWN",
        "Thailand": "THA",
        "Indonesia": "IDN",
        "Israel": "ISR",
        "Saudi Arabia": "SAU",
        "United Arab Emirates": "ARE",
        "Malaysia": "MYS",
        "Philippines": "PHL",
        "Vietnam": "VNM",
        "Pakistan": "PAK",
        "Bangladesh": "BGD",
        "Kazakhstan": "KAZ",
        "Uzbekistan": "UZB",
        "Azerbaijan": "AZE",
        "Kuwait": "KWT",
        "Qatar": "QAT",
        "Oman": "OMN",
        "Bahrain": "BHR",
        "Lebanon": "LBN",
        "Jordan": "JOR",
        "Sri Lanka": "LKA",
        "Myanmar": "MMR",
    },
    "Africa": {
        "South Africa": "ZAF",
        "Nigeria": "NGA",
        "Egypt": "EGY",
        "Kenya": "KEN",
        "Morocco": "MAR",
        "Tanzania": "TZA",
        "Algeria": "DZA",
    },
    "Oceania": {
        "Australia": "AUS",
        "New Zealand": "NZL",
    },
}


def read_countries(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Return `country`, `continent` and `iso3` from `path`, or from the built-in lookup table."""
    if path:
        return read_path(spark, path, schemas.COUNTRIES)
    rows = [
        (country, continent, iso3)
        for continent in COUNTRIES_BY_CONTINENT
        for country, iso3 in COUNTRIES_BY_CONTINENT[continent].items()
    ]
    return create_small_table(
        spark, rows, "country string, continent string, iso3 string"
    )
