"""Defaults of the jobs; every job also takes them as arguments."""

# The domain whose accounts the user jobs manage.
PUPIL_DOMAIN = "pupils.example.org"

# The admin role the admin jobs manage.
RESET_ROLE = "Reset Student PW"

# Region groups mirror the OU subtree "<prefix>/<region>".
STUDENT_OU_PREFIX = "/Students"
