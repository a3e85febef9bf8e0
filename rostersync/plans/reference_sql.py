"""Reference SQL for the jobs, in DuckDB's dialect, over the exported tables.

Each constant states, independently of the DataFrame code, what one job
returns when run over views named after the exports (``roster_users``,
``directory_users``, ``roster_admins``, ``directory_admins``,
``group_members``, ``org_units``, ``directory_reports``).  The tests run them with DuckDB and compare
rows with the Spark jobs.  Jobs whose results are approximate have none.
"""

# Pupil accounts: the directory rows of the pupil domain, suspension parsed.
_ACCOUNTS = """
all_accounts AS (
  SELECT primaryEmail AS primary_email, givenName AS given_name, familyName AS family_name,
         orgUnitPath AS org_unit_path,
         CASE lower(suspended) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS is_suspended
  FROM directory_users
),
accounts AS (
  SELECT * FROM all_accounts
  WHERE instr(primary_email, '@') > 0
    AND lower(substr(primary_email, instr(primary_email, '@') + 1)) = 'pupils.example.org'
)"""


def _classified(accounts: str = "accounts", roster: str = "roster_users", tag: str = "") -> str:
    return f"""
matched{tag} AS (
  SELECT r.email, r.firstname, r.lastname, r.org, r.suspended, r.password, r.changepassword,
         r.group_email, r.region, r.student_id, r.updated_at,
         a.primary_email, a.given_name, a.family_name, a.org_unit_path, a.is_suspended,
         a.primary_email IS NOT NULL AS in_directory,
         coalesce(r.suspended = 'on', FALSE) AS want_suspended
  FROM {roster} r LEFT JOIN {accounts} a ON r.email = a.primary_email
),
classified{tag} AS (
  SELECT *,
    CASE
      WHEN want_suspended AND coalesce(is_suspended, FALSE) THEN 'dropped'
      WHEN NOT in_directory AND coalesce(suspended = 'off', FALSE) THEN 'create'
      WHEN in_directory AND (coalesce(firstname <> given_name, TRUE)
                             OR coalesce(lastname <> family_name, TRUE)
                             OR coalesce(org <> org_unit_path, TRUE)
                             OR coalesce(want_suspended <> is_suspended, TRUE)) THEN 'update'
      ELSE 'none'
    END AS outcome,
    coalesce(firstname <> given_name, TRUE) AS first_changed,
    coalesce(lastname <> family_name, TRUE) AS last_changed,
    coalesce(org <> org_unit_path, TRUE) AS org_changed,
    coalesce(want_suspended <> is_suspended, TRUE) AS susp_changed
  FROM matched{tag}
)"""


_USERS = "WITH " + _ACCOUNTS + "," + _classified()

# Next pupil snapshot: creates, then updates, of rows with a region; newest record wins.
_NEXT_SNAPSHOT = """,
creates AS (
  SELECT email AS primary_email,
         arg_max({'f': firstname, 'l': lastname, 'o': org, 's': suspended}, updated_at) AS v
  FROM classified WHERE outcome = 'create' AND region IS NOT NULL AND email IS NOT NULL
  GROUP BY email
),
updates AS (
  SELECT primary_email,
         arg_max({'f': firstname, 'l': lastname, 'o': org, 's': suspended}, updated_at) AS v
  FROM classified WHERE outcome = 'update' AND region IS NOT NULL
  GROUP BY primary_email
),
after_creates AS (
  SELECT primary_email, given_name, family_name, org_unit_path, is_suspended FROM accounts
  UNION ALL
  SELECT primary_email, v.f, v.l, v.o, coalesce(v.s = 'on', FALSE) FROM creates
  WHERE primary_email NOT IN (SELECT primary_email FROM accounts)
),
next_snapshot AS (
  SELECT a.primary_email,
         CASE WHEN u.primary_email IS NULL THEN a.given_name ELSE u.v.f END AS given_name,
         CASE WHEN u.primary_email IS NULL THEN a.family_name ELSE u.v.l END AS family_name,
         CASE WHEN u.primary_email IS NULL THEN a.org_unit_path ELSE u.v.o END AS org_unit_path,
         CASE WHEN u.primary_email IS NULL THEN a.is_suspended ELSE coalesce(u.v.s = 'on', FALSE) END
           AS is_suspended
  FROM after_creates a LEFT JOIN updates u ON a.primary_email = u.primary_email
),
targets AS (
  SELECT DISTINCT group_email, region, '/Students/' || region AS ou_root
  FROM classified
  WHERE outcome <> 'dropped' AND group_email IS NOT NULL AND region IS NOT NULL
),
desired AS (
  SELECT DISTINCT t.group_email, s.primary_email AS member_email
  FROM next_snapshot s JOIN targets t
    ON s.org_unit_path = t.ou_root OR starts_with(s.org_unit_path, t.ou_root || '/')
  WHERE NOT coalesce(s.is_suspended, FALSE)
),
target_groups AS (SELECT DISTINCT group_email FROM targets),
delta AS (
  SELECT d.group_email, d.member_email, 'add' AS action
  FROM desired d LEFT JOIN group_members g
    ON d.group_email = g.group_email AND d.member_email = g.member_email
  WHERE g.member_email IS NULL
  UNION ALL
  SELECT g.group_email, g.member_email, 'remove' AS action
  FROM group_members g LEFT JOIN desired d
    ON d.group_email = g.group_email AND d.member_email = g.member_email
  WHERE g.member_role = 'member' AND d.member_email IS NULL
    AND g.group_email IN (SELECT group_email FROM target_groups)
)"""

SCAN_ROSTER_USERS_SQL = """
SELECT email, firstname, lastname, org, suspended, password, changepassword, group_email, region,
       student_id, updated_at
FROM roster_users"""

SCAN_DIRECTORY_USERS_SQL = "WITH " + _ACCOUNTS + """
SELECT primary_email, given_name, family_name, org_unit_path, is_suspended FROM all_accounts"""

SNAPSHOT_DOMAIN_USERS_SQL = "WITH " + _ACCOUNTS + """
SELECT primary_email, given_name, family_name, org_unit_path, is_suspended FROM accounts"""

SCAN_ROSTER_ADMINS_SQL = """
SELECT "user" AS admin_email, "OU" AS org_unit, region FROM roster_admins"""

SCAN_DIRECTORY_ADMINS_SQL = """
SELECT roleAssignmentId AS role_assignment_id, role AS role_name, assignedToUser AS assigned_to,
       lower(assignedToUser) AS assigned_to_lower, scopeType AS scope_type,
       orgUnit AS assigned_org_unit
FROM directory_admins"""

_GRANTS = """
role_grants AS (
  SELECT roleAssignmentId AS role_assignment_id, assignedToUser AS assigned_to,
         lower(assignedToUser) AS assigned_to_lower, orgUnit AS assigned_org_unit
  FROM directory_admins WHERE role = 'Reset Student PW'
),
wanted_grants AS (SELECT "user" AS admin_email, "OU" AS org_unit, region FROM roster_admins),
admin_creates AS (
  SELECT w.* FROM wanted_grants w
  WHERE NOT EXISTS (SELECT 1 FROM role_grants g
                    WHERE g.assigned_to_lower = w.admin_email
                      AND g.assigned_org_unit IS NOT DISTINCT FROM w.org_unit)
)"""

SNAPSHOT_ROLE_GRANTS_SQL = "WITH " + _GRANTS + """
SELECT role_assignment_id, assigned_to, assigned_to_lower, assigned_org_unit FROM role_grants"""

MATCH_ADMINS_SQL = "WITH " + _GRANTS + """
SELECT w.admin_email, w.org_unit, w.region, g.assigned_to, g.assigned_org_unit,
       g.role_assignment_id IS NOT NULL AS in_directory
FROM wanted_grants w LEFT JOIN role_grants g
  ON g.assigned_to_lower = w.admin_email AND g.assigned_org_unit IS NOT DISTINCT FROM w.org_unit"""

ADMINS_TO_CREATE_SQL = "WITH " + _GRANTS + """
SELECT admin_email, org_unit, region FROM admin_creates"""

UNREQUESTED_ADMIN_GRANTS_SQL = "WITH " + _GRANTS + """
SELECT g.role_assignment_id, g.assigned_to, g.assigned_org_unit FROM role_grants g
WHERE NOT EXISTS (SELECT 1 FROM wanted_grants w
                  WHERE w.admin_email = g.assigned_to_lower
                    AND w.org_unit IS NOT DISTINCT FROM g.assigned_org_unit)"""

PARENT_ONLY_ADMIN_GRANTS_SQL = "WITH " + _GRANTS + """
SELECT DISTINCT c.admin_email, c.org_unit, g.assigned_org_unit AS held_org_unit
FROM admin_creates c JOIN role_grants g ON g.assigned_to_lower = c.admin_email
WHERE c.org_unit IS NOT NULL AND g.assigned_org_unit IS NOT NULL
  AND (starts_with(c.org_unit, g.assigned_org_unit || '/')
       OR (g.assigned_org_unit = '/' AND starts_with(c.org_unit, '/') AND c.org_unit <> '/'))"""

PREP_ADMINS_SQL = "WITH " + _GRANTS + """
SELECT lower(region) AS region_key, count(*) AS "rows" FROM admin_creates
WHERE region IS NOT NULL GROUP BY 1
UNION ALL
SELECT NULL, count(*) FROM admin_creates WHERE region IS NULL"""

ADMIN_SYNC_CYCLE_SQL = "WITH " + _GRANTS + """
SELECT DISTINCT assigned_to, assigned_org_unit, 'Reset Student PW' AS role_name FROM (
  SELECT assigned_to, assigned_org_unit FROM role_grants
  UNION ALL
  SELECT admin_email, org_unit FROM admin_creates WHERE region IS NOT NULL
)"""

MATCH_USERS_SQL = _USERS + """
SELECT email, firstname, lastname, org, suspended, password, changepassword, group_email, region,
       student_id, updated_at, primary_email, given_name, family_name, org_unit_path, is_suspended,
       in_directory, want_suspended
FROM classified"""

USER_ACTIONS_SQL = _USERS + """
SELECT email, region, outcome AS action FROM classified WHERE outcome IN ('create', 'update')"""

USERS_TO_CREATE_SQL = _USERS + """
SELECT email, firstname, lastname, suspended, org, password, changepassword, region
FROM classified WHERE outcome = 'create'"""

USERS_TO_UPDATE_SQL = _USERS + """
SELECT primary_email, firstname, lastname, suspended, org, 'off' AS changepassword, region
FROM classified WHERE outcome = 'update'"""

DISTINCT_GROUPS_SQL = _USERS + """
SELECT DISTINCT group_email, region FROM classified WHERE outcome <> 'dropped'"""

GROUP_SYNC_TARGETS_SQL = _USERS + """
SELECT DISTINCT group_email, region, '/Students/' || region AS ou_root
FROM classified
WHERE outcome <> 'dropped' AND group_email IS NOT NULL AND region IS NOT NULL"""

MULTI_REGION_GROUPS_SQL = _USERS + """
SELECT group_email, list_sort(list(DISTINCT region)) AS regions,
       CAST(count(DISTINCT region) AS INTEGER) AS n_regions
FROM classified
WHERE outcome <> 'dropped' AND group_email IS NOT NULL AND region IS NOT NULL
GROUP BY group_email HAVING count(DISTINCT region) >= 2"""

REGION_ACTION_SUMMARY_SQL = _USERS + """
SELECT region, outcome, count(*) AS "rows" FROM classified GROUP BY region, outcome"""

UPDATE_FIELD_CHANGES_SQL = _USERS + """
SELECT region, count(*) AS updates,
       count(*) FILTER (WHERE first_changed) AS first_name,
       count(*) FILTER (WHERE last_changed) AS last_name,
       count(*) FILTER (WHERE org_changed) AS org_unit,
       count(*) FILTER (WHERE susp_changed) AS suspension
FROM classified WHERE outcome = 'update' GROUP BY region"""

ALWAYS_UPDATED_ACCOUNTS_SQL = _USERS + """,
flags AS (
  SELECT email, primary_email,
         bool_or(firstname IS NULL OR given_name IS NULL) AS f,
         bool_or(lastname IS NULL OR family_name IS NULL) AS l,
         bool_or(org IS NULL OR org_unit_path IS NULL) AS o,
         bool_or(is_suspended IS NULL) AS s
  FROM classified WHERE outcome = 'update' GROUP BY email, primary_email
)
SELECT email, primary_email,
       list_filter([CASE WHEN f THEN 'first_name' END, CASE WHEN l THEN 'last_name' END,
                    CASE WHEN o THEN 'org_unit' END, CASE WHEN s THEN 'suspension' END],
                   lambda x: x IS NOT NULL) AS null_fields
FROM flags WHERE f OR l OR o OR s"""

DIRECTORY_ONLY_ACCOUNTS_SQL = "WITH " + _ACCOUNTS + """
SELECT primary_email, org_unit_path, is_suspended FROM accounts
WHERE primary_email NOT IN (SELECT email FROM roster_users WHERE email IS NOT NULL)"""

CASE_ONLY_EMAIL_MATCHES_SQL = "WITH " + _ACCOUNTS + """
SELECT DISTINCT r.email, a.primary_email
FROM roster_users r JOIN accounts a ON lower(trim(r.email)) = lower(trim(a.primary_email))
WHERE r.email IS NOT NULL
  AND r.email NOT IN (SELECT primary_email FROM accounts)"""

_CONFLICTS = """
versions AS (
  SELECT email, count(*) AS n, max(updated_at) AS latest
  FROM roster_users WHERE email IS NOT NULL
  GROUP BY email, firstname, lastname, org, suspended, password, changepassword, group_email, region
),
conflicts AS (
  SELECT email, sum(n)::BIGINT AS "rows", count(*) AS versions, max(latest) AS latest_updated_at
  FROM versions GROUP BY email HAVING count(*) > 1
)"""

CONFLICTING_ROSTER_KEYS_SQL = "WITH " + _CONFLICTS + """
SELECT email, "rows", versions, latest_updated_at FROM conflicts"""

ROSTER_QUARANTINE_SQL = "WITH " + _CONFLICTS + """
SELECT student_id, email, region, updated_at, 'null_email' AS reason FROM roster_users
WHERE email IS NULL
UNION ALL
SELECT student_id, email, region, updated_at, 'null_region' FROM roster_users WHERE region IS NULL
UNION ALL
SELECT r.student_id, r.email, r.region, r.updated_at, 'conflict'
FROM roster_users r JOIN conflicts c ON r.email = c.email
WHERE r.updated_at IS DISTINCT FROM c.latest_updated_at"""

ROSTER_UNKNOWN_ORG_UNITS_SQL = """
SELECT org, count(*) AS "rows" FROM roster_users
WHERE org IS NOT NULL AND org NOT IN (SELECT orgUnitPath FROM org_units)
GROUP BY org"""

OU_SUBTREE_ACCOUNT_COUNTS_SQL = "WITH " + _ACCOUNTS + """
SELECT u.orgUnitPath AS org_unit_path, count(a.primary_email) AS accounts,
       count(a.primary_email) FILTER (WHERE NOT coalesce(a.is_suspended, FALSE)) AS active
FROM org_units u LEFT JOIN accounts a
  ON a.org_unit_path = u.orgUnitPath
  OR starts_with(a.org_unit_path, u.orgUnitPath || '/')
  OR (u.orgUnitPath = '/' AND starts_with(a.org_unit_path, '/'))
GROUP BY u.orgUnitPath"""

OU_TREE_CLOSURE_SQL = """
WITH RECURSIVE walk(ancestor, descendant, depth) AS (
  SELECT orgUnitPath, orgUnitPath, 0 FROM org_units
  UNION
  SELECT u.parentOrgUnitPath, w.descendant, w.depth + 1
  FROM walk w JOIN org_units u ON u.orgUnitPath = w.ancestor
  WHERE u.parentOrgUnitPath IS NOT NULL AND w.depth < (SELECT count(*) FROM org_units)
)
SELECT ancestor, descendant, CAST(min(depth) AS INTEGER) AS depth
FROM walk GROUP BY ancestor, descendant"""

APPLY_USER_CREATES_SQL = _USERS + _NEXT_SNAPSHOT + """
SELECT primary_email, given_name, family_name, org_unit_path, is_suspended FROM after_creates"""

APPLY_USER_UPDATES_SQL = _USERS + _NEXT_SNAPSHOT + """
SELECT a.primary_email,
       CASE WHEN u.primary_email IS NULL THEN a.given_name ELSE u.v.f END AS given_name,
       CASE WHEN u.primary_email IS NULL THEN a.family_name ELSE u.v.l END AS family_name,
       CASE WHEN u.primary_email IS NULL THEN a.org_unit_path ELSE u.v.o END AS org_unit_path,
       CASE WHEN u.primary_email IS NULL THEN a.is_suspended ELSE coalesce(u.v.s = 'on', FALSE) END
         AS is_suspended
FROM accounts a LEFT JOIN updates u ON a.primary_email = u.primary_email"""

NEXT_ACCOUNT_SNAPSHOT_SQL = _USERS + _NEXT_SNAPSHOT + """
SELECT primary_email, given_name, family_name, org_unit_path, is_suspended FROM next_snapshot"""

OU_SUBTREE_MEMBERS_SQL = _USERS + _NEXT_SNAPSHOT + """
SELECT group_email, member_email FROM desired"""

GROUP_MEMBERSHIP_DELTA_SQL = _USERS + _NEXT_SNAPSHOT + """
SELECT group_email, member_email, action FROM delta"""

NEXT_GROUP_MEMBERS_SQL = _USERS + _NEXT_SNAPSHOT + """
SELECT g.group_email, g.member_email, g.member_role FROM group_members g
WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE d.action = 'remove'
                  AND d.group_email = g.group_email AND d.member_email = g.member_email)
UNION ALL
SELECT group_email, member_email, 'member' FROM delta WHERE action = 'add'"""

REGION_MEMBER_COUNTS_SQL = _USERS + _NEXT_SNAPSHOT + """,
before AS (
  SELECT group_email, count(*) AS n FROM group_members WHERE member_role = 'member'
  GROUP BY group_email
),
moves AS (
  SELECT group_email, count(*) FILTER (WHERE action = 'add') AS adds,
         count(*) FILTER (WHERE action = 'remove') AS removes
  FROM delta GROUP BY group_email
)
SELECT t.group_email, coalesce(b.n, 0) AS members_before, coalesce(m.adds, 0) AS adds,
       coalesce(m.removes, 0) AS removes,
       coalesce(b.n, 0) + coalesce(m.adds, 0) - coalesce(m.removes, 0) AS members_after
FROM target_groups t LEFT JOIN before b USING (group_email) LEFT JOIN moves m USING (group_email)"""

RERUN_USER_ACTIONS_SQL = _USERS + _NEXT_SNAPSHOT + "," + _classified("next_snapshot", tag="2") + """
SELECT email, region, outcome AS action FROM classified2 WHERE outcome IN ('create', 'update')"""

PREP_USERS_SQL = _USERS + """,
change_rows AS (
  SELECT 'user_create' AS change_set, region FROM classified WHERE outcome = 'create'
  UNION ALL
  SELECT 'user_update', region FROM classified WHERE outcome = 'update'
  UNION ALL
  SELECT 'group', region FROM (SELECT DISTINCT group_email, region FROM classified
                               WHERE outcome <> 'dropped')
),
sets AS (SELECT * FROM (VALUES ('user_create'), ('user_update'), ('group')) s(change_set))
SELECT change_set, lower(region) AS region_key, count(*) AS "rows" FROM change_rows
WHERE region IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT s.change_set, NULL, count(c.change_set) FROM sets s
LEFT JOIN change_rows c ON c.change_set = s.change_set AND c.region IS NULL
GROUP BY s.change_set"""

READ_REGION_CHANGE_SET_SQL = _USERS + """
SELECT email, firstname, lastname, suspended, org, password, changepassword, region
FROM classified WHERE outcome = 'create' AND region IS NOT NULL AND lower(region) = 'central'"""

UPSERT_ROSTER_LATEST_SQL = """
SELECT unnest(arg_max(r, r.updated_at))
FROM roster_users r WHERE r.email IS NOT NULL GROUP BY r.email"""

_STREAM_ACTIONS = "WITH " + _ACCOUNTS + """,
latest AS (
  SELECT unnest(arg_max(r, r.updated_at))
  FROM roster_users r WHERE r.email IS NOT NULL GROUP BY r.email
),""" + _classified(roster="latest")

STREAM_USER_ACTIONS_SQL = _STREAM_ACTIONS + """
SELECT email, region, outcome AS action FROM classified WHERE outcome IN ('create', 'update')"""

STREAM_REGION_ACTION_COUNTS_SQL = _STREAM_ACTIONS + """
SELECT region, outcome AS action, count(*) AS "rows" FROM classified
WHERE outcome IN ('create', 'update') GROUP BY region, outcome"""

MEMBERSHIP_REMOVAL_REASONS_SQL = _USERS + _NEXT_SNAPSHOT + """
SELECT d.group_email, d.member_email,
       CASE WHEN s.primary_email IS NULL THEN 'not_an_account'
            WHEN coalesce(s.is_suspended, FALSE) THEN 'suspended'
            ELSE 'outside_subtree' END AS reason,
       s.org_unit_path
FROM delta d LEFT JOIN next_snapshot s ON s.primary_email = d.member_email
WHERE d.action = 'remove'"""

REGION_KEY_SPELLINGS_SQL = """
SELECT lower(region) AS region_key, list_sort(list(DISTINCT region)) AS spellings,
       CAST(count(DISTINCT region) AS INTEGER) AS n_spellings, count(*) AS "rows"
FROM roster_users WHERE region IS NOT NULL GROUP BY lower(region)"""

ACCOUNT_REGION_MOVES_SQL = _USERS + """,
roots AS (
  SELECT email, region,
         nullif(regexp_extract(org_unit_path, '^(/Students/[^/]+)', 1), '') AS from_ou_root,
         nullif(regexp_extract(org, '^(/Students/[^/]+)', 1), '') AS to_ou_root
  FROM (
    SELECT *, row_number() OVER (PARTITION BY email ORDER BY updated_at DESC NULLS LAST,
      firstname DESC NULLS LAST, lastname DESC NULLS LAST, org DESC NULLS LAST,
      suspended DESC NULLS LAST, region DESC) AS version
    FROM classified WHERE outcome = 'update' AND region IS NOT NULL)
  WHERE version = 1
)
SELECT email, region, from_ou_root, to_ou_root FROM roots
WHERE from_ou_root IS DISTINCT FROM to_ou_root"""

ADMIN_GRANT_COVERAGE_SQL = "WITH " + _GRANTS + """,
next_grants AS (
  SELECT DISTINCT assigned_to, assigned_org_unit FROM (
    SELECT assigned_to, assigned_org_unit FROM role_grants
    UNION ALL
    SELECT admin_email, org_unit FROM admin_creates WHERE region IS NOT NULL)
),
people AS (SELECT DISTINCT lower("user") AS person FROM roster_admins),
g AS (
  SELECT DISTINCT lower(assigned_to) AS person, assigned_org_unit AS ou FROM next_grants
  WHERE lower(assigned_to) IN (SELECT person FROM people)
),
per AS (
  SELECT person, count(DISTINCT ou) AS ou_grants, bool_or(ou IS NULL) AS directory_wide
  FROM g GROUP BY person
),
cov AS (
  SELECT g.person, count(DISTINCT u.orgUnitPath) AS units_covered
  FROM g JOIN org_units u
    ON g.ou IS NULL OR u.orgUnitPath = g.ou OR starts_with(u.orgUnitPath, g.ou || '/')
       OR (g.ou = '/' AND starts_with(u.orgUnitPath, '/'))
  GROUP BY g.person
)
SELECT p.person, coalesce(per.ou_grants, 0) AS ou_grants,
       coalesce(per.directory_wide, FALSE) AS directory_wide,
       coalesce(cov.units_covered, 0) AS units_covered
FROM people p LEFT JOIN per USING (person) LEFT JOIN cov USING (person)"""


# Every account's states over time, by their reports.
_HISTORY = """,
reported AS (
  SELECT DISTINCT primaryEmail AS primary_email, reportedAt AS valid_from, reportId,
    {'g': givenName, 'f': familyName, 'o': orgUnitPath,
     's': CASE lower(suspended) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END} AS v
  FROM directory_reports
  QUALIFY rank() OVER (PARTITION BY primaryEmail, reportedAt ORDER BY reportId DESC) = 1
),
states AS (
  SELECT primary_email, valid_from, v FROM reported
  UNION ALL
  SELECT primary_email, NULL, {'g': given_name, 'f': family_name, 'o': org_unit_path, 's': is_suspended} FROM all_accounts
),
marked AS (
  SELECT *, row_number() OVER w > 1 AND v IS NOT DISTINCT FROM lag(v) OVER w AS same FROM states
  WINDOW w AS (PARTITION BY primary_email ORDER BY valid_from NULLS FIRST)
),
history AS (
  SELECT primary_email, v.g AS given_name, v.f AS family_name, v.o AS org_unit_path, v.s AS is_suspended, valid_from,
         lead(valid_from) OVER (PARTITION BY primary_email ORDER BY valid_from NULLS FIRST) AS valid_to
  FROM marked WHERE NOT same
),
pupil_history AS (
  SELECT * FROM history WHERE lower(substr(primary_email, instr(primary_email, '@') + 1)) = 'pupils.example.org'
)"""

ACCOUNT_HISTORY_SQL = "WITH " + _ACCOUNTS + _HISTORY + """
SELECT * FROM history"""

DIRECTORY_DRIFT_SQL = "WITH " + _ACCOUNTS + _HISTORY + """,
changes AS (
  SELECT *, lag(given_name) OVER w AS old_g, lag(family_name) OVER w AS old_f, lag(org_unit_path) OVER w AS old_o,
         lag(is_suspended) OVER w AS old_s, row_number() OVER w AS k
  FROM history WINDOW w AS (PARTITION BY primary_email ORDER BY valid_from NULLS FIRST)
),
in_force AS (
  SELECT c.*, r.firstname, r.lastname, r.org, coalesce(r.suspended = 'on', FALSE) AS off
  FROM changes c JOIN roster_users r ON r.email = c.primary_email AND r.updated_at <= c.valid_from
  WHERE c.k > 1
  QUALIFY row_number() OVER (PARTITION BY c.primary_email, c.valid_from ORDER BY r.updated_at DESC) = 1
),
attributes AS (
  SELECT primary_email, valid_from AS changed_at, 'first_name' AS attribute, old_g AS old_value, given_name AS new_value, firstname AS roster_value FROM in_force
  UNION ALL SELECT primary_email, valid_from, 'last_name', old_f, family_name, lastname FROM in_force
  UNION ALL SELECT primary_email, valid_from, 'org_unit', old_o, org_unit_path, org FROM in_force
  UNION ALL SELECT primary_email, valid_from, 'suspension', old_s::text, is_suspended::text, off::text FROM in_force
)
SELECT * FROM attributes
WHERE new_value IS DISTINCT FROM old_value AND new_value IS DISTINCT FROM roster_value"""

EXPORT_CHANGES_SQL = "WITH " + _ACCOUNTS + _HISTORY + """,
present AS (SELECT * FROM pupil_history WHERE valid_to IS NULL),
compared AS (
  SELECT coalesce(p.primary_email, a.primary_email) AS primary_email,
         CASE WHEN a.primary_email IS NULL THEN 'added' WHEN p.primary_email IS NULL THEN 'removed' ELSE 'changed' END AS change,
         list_filter([CASE WHEN a.given_name IS DISTINCT FROM p.given_name THEN 'given_name' END,
                      CASE WHEN a.family_name IS DISTINCT FROM p.family_name THEN 'family_name' END,
                      CASE WHEN a.org_unit_path IS DISTINCT FROM p.org_unit_path THEN 'org_unit_path' END,
                      CASE WHEN a.is_suspended IS DISTINCT FROM p.is_suspended THEN 'is_suspended' END], lambda x: x IS NOT NULL) AS differing
  FROM accounts a FULL JOIN present p ON a.primary_email = p.primary_email
)
SELECT primary_email, change, CASE WHEN change = 'changed' THEN differing ELSE [] END AS attributes
FROM compared WHERE change <> 'changed' OR len(differing) > 0"""

ACCOUNT_GAPS_SQL = _USERS + """
SELECT email, region, outcome AS gap FROM classified WHERE outcome IN ('create', 'update')
UNION ALL
SELECT primary_email, NULL, 'not_in_roster' FROM accounts
WHERE primary_email NOT IN (SELECT email FROM roster_users WHERE email IS NOT NULL)"""

# Looks at every email on every day.
DAILY_SYNC_BACKLOG_SQL = "WITH " + _ACCOUNTS + _HISTORY + """,
days AS (
  SELECT unnest(generate_series(min(updated_at)::date, max(updated_at)::date, INTERVAL 1 DAY))::date AS day FROM roster_users
),
asked AS (
  SELECT d.day, r.* FROM days d JOIN roster_users r ON r.updated_at::date <= d.day WHERE r.email IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY d.day, r.email ORDER BY r.updated_at DESC) = 1
),
held AS (
  SELECT d.day, h.* FROM days d JOIN pupil_history h ON h.valid_from IS NULL OR h.valid_from::date <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.day, h.primary_email ORDER BY h.valid_from DESC NULLS LAST) = 1
),
due AS (
  SELECT a.day, a.region, a.email,
    CASE WHEN coalesce(a.suspended = 'on', FALSE) AND coalesce(h.is_suspended, FALSE) THEN NULL
         WHEN h.primary_email IS NULL THEN CASE WHEN a.suspended = 'off' THEN 'create' END
         WHEN coalesce(a.firstname <> h.given_name, TRUE) OR coalesce(a.lastname <> h.family_name, TRUE)
           OR coalesce(a.org <> h.org_unit_path, TRUE)
           OR coalesce(coalesce(a.suspended = 'on', FALSE) <> h.is_suspended, TRUE) THEN 'update' END AS action
  FROM asked a LEFT JOIN held h ON h.day = a.day AND h.primary_email = a.email
)
SELECT day, region, action, count(DISTINCT email) AS accounts FROM due WHERE action IS NOT NULL GROUP BY ALL"""

UNDO_USER_SYNC_SQL = _USERS + _NEXT_SNAPSHOT + """
SELECT 'account' AS change_kind, CASE WHEN a.primary_email IS NULL THEN 'remove' ELSE 'restore' END AS action,
       n.primary_email AS email, NULL::text AS group_email, a.given_name, a.family_name, a.org_unit_path, a.is_suspended
FROM next_snapshot n LEFT JOIN accounts a USING (primary_email)
WHERE a.primary_email IS NULL
   OR (a.given_name, a.family_name, a.org_unit_path, a.is_suspended)
      IS DISTINCT FROM (n.given_name, n.family_name, n.org_unit_path, n.is_suspended)
UNION ALL
SELECT 'membership', CASE action WHEN 'add' THEN 'remove' ELSE 'add' END, member_email, group_email, NULL, NULL, NULL, NULL
FROM delta"""

MISSPELT_ACCOUNT_EMAILS_SQL = "WITH " + _ACCOUNTS + """,
emails AS (SELECT DISTINCT email, lower(trim(email, ' ')) AS e FROM roster_users WHERE email IS NOT NULL),
known AS (SELECT *, lower(trim(primary_email, ' ')) AS a FROM accounts),
wanted AS MATERIALIZED (SELECT * FROM emails WHERE e NOT IN (SELECT a FROM known)),
held AS MATERIALIZED (SELECT * FROM known WHERE a NOT IN (SELECT e FROM emails))
SELECT email, primary_email, EXISTS (
  SELECT 1 FROM roster_users r WHERE r.email = wanted.email AND r.firstname IS NOT DISTINCT FROM held.given_name
    AND r.lastname IS NOT DISTINCT FROM held.family_name) AS same_name
FROM wanted JOIN held ON abs(length(e) - length(a)) <= 1 AND damerau_levenshtein(e, a) = 1"""

# Prepares as of the last run and as of now, and compares all rows.
def _prepared(tag: str, until: str) -> str:
    return f"""
roster_{tag} AS (
  SELECT * FROM roster_users WHERE email IS NOT NULL AND updated_at <= {until}
  QUALIFY rank() OVER (PARTITION BY email ORDER BY updated_at DESC) = 1
),
accounts_{tag} AS (
  SELECT * FROM pupil_history WHERE valid_from IS NULL OR valid_from <= {until}
  QUALIFY row_number() OVER (PARTITION BY primary_email ORDER BY valid_from DESC NULLS LAST) = 1
),""" + _classified(f"accounts_{tag}", f"roster_{tag}", f"_{tag}") + f""",
sets_{tag} AS (
  SELECT 'user_create' AS change_set, email, firstname, lastname, suspended, org, password, changepassword, NULL AS group_email, region
  FROM classified_{tag} WHERE outcome = 'create'
  UNION SELECT 'user_update', primary_email, firstname, lastname, suspended, org, NULL, 'off', NULL, region
  FROM classified_{tag} WHERE outcome = 'update'
  UNION SELECT 'group', NULL, NULL, NULL, NULL, NULL, NULL, NULL, group_email, region
  FROM classified_{tag} WHERE outcome <> 'dropped'
)"""


INCREMENTAL_PREP_USERS_SQL = "WITH " + _ACCOUNTS + _HISTORY + "," + _prepared(
    "last", "TIMESTAMPTZ '2026-12-15 00:00:00+00'") + "," + _prepared("now", "TIMESTAMPTZ '9999-01-01 00:00:00+00'") + """
SELECT 'new' AS status, * FROM (FROM sets_now EXCEPT FROM sets_last) WHERE region IS NOT NULL
UNION ALL
SELECT 'withdrawn', * FROM (FROM sets_last EXCEPT FROM sets_now) WHERE region IS NOT NULL"""

LIVE_GROUP_MEMBERSHIPS_SQL = _USERS + _HISTORY + """,
roots AS (
  SELECT DISTINCT group_email, '/Students/' || region AS root FROM classified
  WHERE outcome <> 'dropped' AND group_email IS NOT NULL AND region IS NOT NULL
),
timed AS (SELECT *, row_number() OVER (PARTITION BY primary_email ORDER BY valid_from NULLS FIRST) AS k FROM pupil_history),
belongs AS (
  SELECT DISTINCT group_email, primary_email, k, valid_from, valid_to FROM timed JOIN roots
    ON org_unit_path = root OR starts_with(org_unit_path, root || '/')
  WHERE NOT coalesce(is_suspended, FALSE)
),
firsts AS (
  SELECT * FROM belongs b WHERE NOT EXISTS (
    SELECT 1 FROM belongs x WHERE x.group_email = b.group_email AND x.primary_email = b.primary_email AND x.k = b.k - 1)
),
lasts AS (
  SELECT * FROM belongs b WHERE NOT EXISTS (
    SELECT 1 FROM belongs x WHERE x.group_email = b.group_email AND x.primary_email = b.primary_email AND x.k = b.k + 1)
)
SELECT f.group_email, f.primary_email AS member_email, f.valid_from AS joined_at, l.valid_to AS left_at
FROM firsts f JOIN lasts l USING (group_email, primary_email) WHERE l.k >= f.k
QUALIFY row_number() OVER (PARTITION BY f.group_email, f.primary_email, f.k ORDER BY l.k) = 1"""

PUPIL_RESET_HELPERS_SQL = _USERS + _NEXT_SNAPSHOT + "," + _GRANTS + """,
held AS (
  SELECT DISTINCT lower(assigned_to) AS admin, assigned_org_unit AS unit FROM (
    SELECT assigned_to, assigned_org_unit FROM role_grants
    UNION ALL
    SELECT admin_email, org_unit FROM admin_creates WHERE region IS NOT NULL)
  WHERE lower(assigned_to) IN (SELECT primary_email FROM all_accounts WHERE NOT coalesce(is_suspended, FALSE))
),
pupils AS (SELECT primary_email, org_unit_path FROM next_snapshot WHERE NOT coalesce(is_suspended, FALSE)),
paths AS (SELECT DISTINCT org_unit_path AS path FROM pupils),
covering AS (
  SELECT p.path, h.admin, h.unit FROM paths p JOIN held h
    ON h.unit IS NULL OR h.unit = p.path OR starts_with(p.path, h.unit || '/') OR (h.unit = '/' AND starts_with(p.path, '/'))
),
nearest AS (SELECT path, count(DISTINCT admin) AS admins, arg_max(unit, length(unit)) AS unit FROM covering GROUP BY path),
counted AS (
  SELECT n.path, n.admins, n.unit, count(DISTINCT c.admin) AS here
  FROM nearest n JOIN covering c ON c.path IS NOT DISTINCT FROM n.path AND c.unit IS NOT DISTINCT FROM n.unit GROUP BY ALL
)
SELECT primary_email, org_unit_path, coalesce(admins, 0) AS admins, unit AS nearest_unit, coalesce(here, 0) AS nearest_admins
FROM pupils LEFT JOIN counted ON path IS NOT DISTINCT FROM org_unit_path"""
