"""Row predicates shared by the jobs.

They follow SQL null semantics: a null label yields null, which `where` and `any_row` treat as false.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, length

from roadledger import labels
from roadledger.schemas import DAMAGE_COLUMNS, FACTOR_COLUMNS


def not_in(column: str, values: Sequence[str]) -> Column:
    """Check whether the column is non-null and not in `values`."""
    return ~col(column).isin(*values)


def any_in(columns: Iterable[str], values: Sequence[str]) -> Column:
    """Check whether at least one column is in `values`, even if the others are null."""
    return reduce(or_, (col(column).isin(*values) for column in columns))


def has_crash_id() -> Column:
    return col("crash_id").isNotNull()


def has_unit_key() -> Column:
    return has_crash_id() & col("unit_nbr").isNotNull()


def is_driver() -> Column:
    """Check whether the person is the unit's driver, including motorcycle riders."""
    return col("prsn_type_id").startswith(labels.DRIVER)


def is_killed() -> Column:
    return col("prsn_injry_sev_id") == labels.KILLED


def is_male() -> Column:
    return col("prsn_gndr_id") == labels.MALE


def is_licensed() -> Column:
    return col("drvr_lic_type_id").isin(*labels.VALID_LICENCES)


def airbag_not_deployed() -> Column:
    return col("prsn_airbag_id") == labels.AIRBAG_NOT_DEPLOYED


def is_driver_killed_without_airbag() -> Column:
    """Match killed drivers whose airbag did not deploy, excluding motorcycle riders."""
    return (col("prsn_type_id") == labels.DRIVER) & is_killed() & airbag_not_deployed()


def has_known_ethnicity() -> Column:
    return not_in("prsn_ethnicity_id", labels.ETHNICITY_PLACEHOLDERS)


def has_known_make() -> Column:
    return not_in("veh_make_id", labels.MAKE_PLACEHOLDERS)


def has_known_body_style() -> Column:
    return not_in("veh_body_styl_id", labels.BODY_STYLE_PLACEHOLDERS)


def has_full_vin() -> Column:
    """Check whether the VIN is full length; shorter values are placeholders or truncated."""
    return length("vin") == labels.VIN_LENGTH


def is_motorcycle() -> Column:
    return col("veh_body_styl_id").contains(labels.MOTORCYCLE)


def is_hit_and_run() -> Column:
    return col("veh_hnr_fl") == labels.HIT_AND_RUN


def involves_alcohol() -> Column:
    return any_in(FACTOR_COLUMNS, labels.ALCOHOL_FACTORS)


def has_deaths() -> Column:
    return col("death_cnt") > 0


def is_insured() -> Column:
    return col("fin_resp_type_id").isin(*labels.INSURANCE_COVERS)


def is_severely_damaged() -> Column:
    return any_in(DAMAGE_COLUMNS, labels.SEVERE_DAMAGE)


def is_speeding_charge() -> Column:
    return col("charge").contains(labels.SPEED)


def reports_no_property() -> Column:
    """Check whether the damages row explicitly reports no property damage."""
    return col("damaged_property") == labels.NONE
