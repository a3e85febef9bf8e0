"""Hand-made rows covering each branch of the user and admin rules.

All names and addresses are made up for the tests.
"""

import datetime as dt

from pyspark.sql import types as T

ROSTER_USERS = [
    # email, firstname, lastname, org, suspended, group_email, region
    ("same@example.org", "Ann", "Lee", "/Students/North", "off", "north@example.org", "North"),
    ("new@example.org", "Bo", "Kim", "/Students/North/A", "off", "north@example.org", "North"),
    ("never@example.org", "Cy", "Poe", "/Students/West", "on", "west@example.org", "West"),
    ("gone@example.org", "Di", "Fox", "/Students/East", "on", "east@example.org", "East"),
    ("first@example.org", "Ed", "Ray", "/Students/North", "off", "north@example.org", "North"),
    ("last@example.org", "Flo", "Day", "/Students/South", "off", "south@example.org", "South"),
    ("moved@example.org", "Gil", "Orr", "/Students/South/B", "off", "south@example.org", "South"),
    ("suspend@example.org", "Hal", "Ito", "/Students/South", "on", "south@example.org", "South"),
    ("revive@example.org", "Ida", "Roy", "/Students/South", "off", "south@example.org", "South"),
    ("nulls@example.org", "Jo", None, "/Students/South", "off", "south@example.org", "South"),
    ("Case@example.org", "Kai", "Wu", "/Students/South", "off", "south@example.org", "South"),
    ("noflag@example.org", "Lu", "Ng", "/Students/North", None, "north@example.org", "North"),
    ("oddflag@example.org", "Mo", "Ali", "/Students/North", "ON", "north@example.org", "North"),
    ("noregion@example.org", "Ned", "Coe", "/Students/North", "off", "north@example.org", None),
    ("upper@example.org", "Oz", "Eze", "/Students/North", "off", "north@example.org", "NORTH"),
]

DIRECTORY_USERS = [
    # primaryEmail, givenName, familyName, orgUnitPath, suspended
    ("same@example.org", "Ann", "Lee", "/Students/North", "False"),
    ("gone@example.org", "Diana", "Fox", "/Students/East", "True"),
    ("first@example.org", "Edward", "Ray", "/Students/North", "False"),
    ("last@example.org", "Flo", "Knight", "/Students/South", "False"),
    ("moved@example.org", "Gil", "Orr", "/Students/North", "False"),
    ("suspend@example.org", "Hal", "Ito", "/Students/South", "False"),
    ("revive@example.org", "Ida", "Roy", "/Students/South", "True"),
    ("nulls@example.org", "Jo", None, "/Students/South", "False"),
    ("case@example.org", "Kai", "Wu", "/Former", "False"),
    ("oddflag@example.org", "Mo", "Ali", "/Students/North", "False"),
    ("orphan@example.org", "Pat", "Gee", "/Students/North/A", "False"),
    ("near@example.org", "Quin", "Hay", "/Students/Northwest", "False"),
    ("other@example.net", "Rae", "Ivy", "/Students/North", "False"),
]

ROSTER_ADMINS = [
    ("a@example.org", "/Students/North", "North"),
    ("a@example.org", "/Students/South", "South"),
    ("B@example.org", "/Students/North", "North"),
    ("c@example.org", None, "North"),
    ("d@example.org", "/Students/South", "South"),
]

DIRECTORY_ADMINS = [
    # roleAssignmentId, role, assignedToUser, scopeType, orgUnit
    (1, "Reset Student PW", "A@example.org", "ORG_UNIT", "/Students/North"),
    (2, "Reset Student PW", "b@example.org", "ORG_UNIT", "/Students/North"),
    (3, "Reset Student PW", "c@example.org", "CUSTOMER", None),
    (4, "Help Desk", "d@example.org", "ORG_UNIT", "/Students/South"),
    (5, "Reset Student PW", "z@example.org", "ORG_UNIT", "/Students/North"),
]

GROUP_MEMBERS = [
    ("north@example.org", "same@example.org", "member"),
    ("north@example.org", "moved@example.org", "member"),
    ("north@example.org", "teacher@example.org", "owner"),
    ("south@example.org", "last@example.org", "member"),
    ("south@example.org", "suspend@example.org", "member"),
    ("west@example.org", "never@example.org", "member"),
    ("east@example.org", "gone@example.org", "member"),
]

ROSTER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in
     ["email", "firstname", "lastname", "org", "suspended", "password", "changepassword",
      "group_email", "region"]]
    + [T.StructField("student_id", T.LongType()), T.StructField("updated_at", T.TimestampType())]
)


def roster_rows():
    base = dt.datetime(2026, 9, 1)
    return [
        (e, f, l, o, s, "pw", "on", g, r, 1000 + i, base + dt.timedelta(hours=i))
        for i, (e, f, l, o, s, g, r) in enumerate(ROSTER_USERS)
    ]


def frames(spark):
    """Raw export-form DataFrames of the golden tables."""
    return {
        "roster_users": spark.createDataFrame(roster_rows(), ROSTER_SCHEMA),
        "directory_users": spark.createDataFrame(
            DIRECTORY_USERS, "primaryEmail string, givenName string, familyName string, "
                             "orgUnitPath string, suspended string"),
        "roster_admins": spark.createDataFrame(ROSTER_ADMINS, "user string, OU string, region string"),
        "directory_admins": spark.createDataFrame(
            DIRECTORY_ADMINS, "roleAssignmentId bigint, role string, assignedToUser string, "
                              "scopeType string, orgUnit string"),
        "group_members": spark.createDataFrame(
            GROUP_MEMBERS, "group_email string, member_email string, member_role string"),
    }
