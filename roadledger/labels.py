"""Crash report form labels that the jobs match on. Case and spacing are significant."""

# People.
MALE = "MALE"
FEMALE = "FEMALE"
DRIVER = "DRIVER"
PASSENGER = "PASSENGER"
PEDESTRIAN = "PEDESTRIAN"
VALID_LICENCES = ("COMMERCIAL DRIVER LIC.", "DRIVER LICENSE")

# Injury severities, most severe first.
KILLED = "KILLED"
SERIOUS_INJURY = "SERIOUS INJURY"
MINOR_INJURY = "MINOR INJURY"
POSSIBLE_INJURY = "POSSIBLE INJURY"
NOT_INJURED = "NOT INJURED"

# Airbags and restraints. AIRBAG_DEPLOYED is the prefix of every deployed-airbag label.
AIRBAG_DEPLOYED = "DEPLOYED"
AIRBAG_NOT_DEPLOYED = "NOT DEPLOYED"
AIRBAG_NOT_FITTED = "NOT FITTED"
HELMET = "HELMET"

# Vehicles. MOTORCYCLE is a substring of every two-wheeled body style, and a licence endorsement.
MOTORCYCLE = "MOTORCYCLE"
HIT_AND_RUN = "Y"
VIN_LENGTH = 17
ALCOHOL_FACTORS = ("HAD BEEN DRINKING", "UNDER INFLUENCE - ALCOHOL")
INSURANCE_COVERS = (
    "INSURANCE BINDER",
    "LIABILITY INSURANCE POLICY",
    "PROOF OF LIABILITY INSURANCE",
)

# Damage scale: the lowest level, the prefix of the numbered levels, and the levels above 4.
NO_DAMAGE = "NO DAMAGE"
DAMAGED = "DAMAGED "
SEVERE_DAMAGE = ("DAMAGED 5", "DAMAGED 6", "DAMAGED 7 HIGHEST")

# The keyword that identifies a speeding charge, and the value for "nothing to report".
SPEED = "SPEED"
NONE = "NONE"

# Placeholders. The form spells the catch-all make with one space and the body style with two.
OTHER_STATE = "Other"
MAKE_PLACEHOLDERS = ("NA", "OTHER (EXPLAIN IN NARRATIVE)")
BODY_STYLE_PLACEHOLDERS = (
    "NA",
    "NOT REPORTED",
    "OTHER  (EXPLAIN IN NARRATIVE)",
    "UNKNOWN",
)
ETHNICITY_PLACEHOLDERS = ("NA", "UNKNOWN")
FACTOR_PLACEHOLDERS = ("NA", "NONE")
NOT_AVAILABLE = "NA"
ALL_PLACEHOLDERS = tuple(
    sorted({OTHER_STATE, *MAKE_PLACEHOLDERS, *BODY_STYLE_PLACEHOLDERS})
)
