"""Declared schemas of the inputs and outputs, and the required-column check.

Exports keep the column names their producers write (camel case, dotted
names).  Each scan binds those names to the library's own names; a missing
column fails the job with an error naming it instead of reading as null.
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()

# Roster of desired accounts: the nine text columns the jobs use, then the
# record id and version time.
ROSTER_TEXT_COLUMNS = [
    "email",
    "firstname",
    "lastname",
    "org",
    "suspended",
    "password",
    "changepassword",
    "group_email",
    "region",
]
ROSTER_USERS_SCHEMA = T.StructType(
    [T.StructField(c, STRING) for c in ROSTER_TEXT_COLUMNS]
    + [T.StructField("student_id", T.LongType()), T.StructField("updated_at", T.TimestampType())]
)
ROSTER_USERS_REQUIRED = list(ROSTER_TEXT_COLUMNS)

# Directory account export: export name -> library name.
DIRECTORY_USERS_COLUMNS = {
    "primaryEmail": "primary_email",
    "givenName": "given_name",
    "familyName": "family_name",
    "orgUnitPath": "org_unit_path",
    "suspended": "is_suspended",
}
# Some exports write the name fields with a literal dot in the header.
DIRECTORY_USERS_ALIASES = {"name.givenName": "givenName", "name.familyName": "familyName"}
ACCOUNT_SCHEMA = T.StructType(
    [
        T.StructField("primary_email", STRING),
        T.StructField("given_name", STRING),
        T.StructField("family_name", STRING),
        T.StructField("org_unit_path", STRING),
        T.StructField("is_suspended", T.BooleanType()),
    ]
)
ACCOUNT_COLUMNS = [f.name for f in ACCOUNT_SCHEMA.fields]

# Roster of desired admin grants.
ROSTER_ADMINS_COLUMNS = {"user": "admin_email", "OU": "org_unit", "region": "region"}

# Directory role assignments.
DIRECTORY_ADMINS_COLUMNS = {
    "roleAssignmentId": "role_assignment_id",
    "role": "role_name",
    "assignedToUser": "assigned_to",
    "scopeType": "scope_type",
    "orgUnit": "assigned_org_unit",
}

GROUP_MEMBERS_COLUMNS = ["group_email", "member_email", "member_role"]

ORG_UNITS_COLUMNS = ["orgUnitPath", "orgUnitId", "parentOrgUnitPath", "name", "description"]

# Change sets written by the preparation jobs.  ``updated_at`` travels with
# the user change sets so that the apply step can resolve several versions of
# one account by the newest record.
USER_CREATE_SCHEMA = T.StructType(
    [
        T.StructField(c, STRING)
        for c in [
            "email",
            "firstname",
            "lastname",
            "suspended",
            "org",
            "password",
            "changepassword",
            "region",
        ]
    ]
    + [T.StructField("updated_at", T.TimestampType())]
)
USER_UPDATE_SCHEMA = T.StructType(
    [
        T.StructField(c, STRING)
        for c in [
            "primary_email",
            "firstname",
            "lastname",
            "suspended",
            "org",
            "changepassword",
            "region",
        ]
    ]
    + [T.StructField("updated_at", T.TimestampType())]
)
GROUP_SCHEMA = T.StructType([T.StructField("group_email", STRING), T.StructField("region", STRING)])
ADMIN_CREATE_SCHEMA = T.StructType(
    [T.StructField(c, STRING) for c in ["admin_email", "org_unit", "region"]]
)
CHANGE_SET_SCHEMAS = {
    "user_create": USER_CREATE_SCHEMA,
    "user_update": USER_UPDATE_SCHEMA,
    "group": GROUP_SCHEMA,
    "admin_create": ADMIN_CREATE_SCHEMA,
}


class MissingColumnError(ValueError):
    """An input lacks a column the job needs."""

    def __init__(self, table: str, missing: list[str]):
        self.table = table
        self.missing = missing
        super().__init__(f"{table}: missing required column(s): {', '.join(missing)}")


def require_columns(columns: list[str], required, table: str) -> None:
    """Raise :class:`MissingColumnError` naming every required column absent."""
    have = set(columns)
    missing = [c for c in required if c not in have]
    if missing:
        raise MissingColumnError(table, missing)
