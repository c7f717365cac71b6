"""Parameters of the city the jobs describe: side lists, populations, district units."""

from __future__ import annotations

# Community areas of the north side and of the south side.  A complaint linked
# to areas of both sides is tagged south (the later list wins).
NORTH_COMMUNITIES = ["Ashwood", "Birchfield", "Cedarton", "Elmdale", "Fenbrook", "Glen Park",
                     "Hollis Heights", "Iver Square", "O'Tamsey Ridge", "Lark Grove"]
SOUTH_COMMUNITIES = ["Marlwood", "Norfield", "Oakton", "Pelldale", "Quillbrook", "Rook Park",
                     "Stell Heights", "Tam Square", "Wil Ridge", "Peñasco Grove"]
SIDES = [("north", NORTH_COMMUNITIES), ("south", SOUTH_COMMUNITIES)]
# The same sides as police districts.
DISTRICT_SIDES = [("north", ["14th", "16th", "17th", "18th", "19th", "20th", "24th", "25th"]),
                  ("south", ["2nd", "3rd", "4th", "5th", "6th", "7th", "8th", "9th", "22nd"])]

# Resident populations of the two sides used as rate denominators.
SIDE_POPULATION = {"north": 1039581.0, "south": 4453195.0}

# District unit codes of the north side and of the south side.
NORTH_UNITS = ["018", "019", "020", "024", "016", "017", "014", "025"]
SOUTH_UNITS = ["002", "009", "008", "007", "003", "004", "006", "022", "005"]

# First year of the yearly reports and the last year of the data.
FIRST_REPORT_YEAR = 2000
LAST_DATA_YEAR = 2018


def sql_values(rows) -> str:
    """Rows of Python literals as the body of a SQL ``VALUES`` list."""
    def lit(v):
        if v is None:
            return "NULL"
        if isinstance(v, str):
            return "'" + v.replace("'", "''") + "'"
        return repr(v)
    return ", ".join("(" + ", ".join(lit(v) for v in row) + ")" for row in rows)


def sql_list(values) -> str:
    """Python strings as a SQL ``IN`` list."""
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)
