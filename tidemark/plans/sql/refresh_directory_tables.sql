-- Row count of each table the directory refresh publishes.
SELECT 'directory_users' AS table_name, count(*) AS n_rows FROM (
WITH staff AS (
    SELECT DISTINCT * FROM dir_entries
    WHERE (lower(distinguishedName) = 'dc=ad,dc=northvale,dc=test'
           OR ends_with(lower(distinguishedName), ',dc=ad,dc=northvale,dc=test'))
      AND list_contains(list_transform(objectClass, lambda c: lower(c)), 'user')
      AND lower(objectCategory) = 'person'
      AND ends_with(lower(mail), '@northvale.test')
      AND (givenName IS NOT NULL OR sn IS NOT NULL)
),
shaped AS (
    SELECT sAMAccountName AS Account,
        coalesce(givenName, '''') AS FirstName, coalesce(sn, '''') AS LastName,
        coalesce(displayName, '''') AS DisplayName, coalesce(title, '''') AS Title,
        coalesce(department, '''') AS Department, coalesce(mail, '''') AS EMail,
        telephoneNumber AS Telephone, userPrincipalName, createTimeStamp, whenCreated, whenChanged,
        physicalDeliveryOfficeName AS Location, distinguishedName AS DistinguishedName,
        lastLogon AS LastLogOn,
        CASE WHEN regexp_full_match(trim(lastLogon), '[0-9]+(\.[0-9]+)?')
                  AND TRY_CAST(trim(lastLogon) AS DECIMAL(38,6)) > 0
                  AND TRY_CAST(regexp_extract(trim(lastLogon), '^[0-9]+') AS HUGEINT) // 10 - 11644473600000000 <= 253402300799999999
             THEN make_timestamp(CAST(TRY_CAST(regexp_extract(trim(lastLogon), '^[0-9]+') AS HUGEINT) // 10 - 11644473600000000 AS BIGINT))
        END AS LastLogOnDate,
        homeDrive AS HomeDir, homeDirectory AS HomeDirectory,
        rtrim(CASE WHEN regexp_matches(distinguishedName, '(?s)^(|.*?[^\\]),')
                   THEN regexp_extract(distinguishedName, '(?s)^(|.*?[^\\]),(.*)$', 2)
                   ELSE distinguishedName END, ' ') AS OrgUnit,
        scriptPath AS ScriptPath, manager AS Manager,
        CASE WHEN regexp_matches(manager, '(?s)^[^=]*=(|.*?[^\\]),')
             THEN regexp_extract(manager, '(?s)^[^=]*=(|.*?[^\\]),', 1)
             WHEN strpos(manager, '=') > 0 THEN substr(manager, strpos(manager, '=') + 1)
        END AS ReportsToCN
    FROM staff
),
users AS (
    SELECT * FROM shaped
    WHERE length(rtrim(Title, ' ')) > 3 AND (LastLogOn IS NOT NULL OR Telephone IS NOT NULL)
)
SELECT * FROM users
)
UNION ALL
SELECT 'position_roster' AS table_name, count(*) AS n_rows FROM (
WITH staff AS (
    SELECT DISTINCT * FROM dir_entries
    WHERE (lower(distinguishedName) = 'dc=ad,dc=northvale,dc=test'
           OR ends_with(lower(distinguishedName), ',dc=ad,dc=northvale,dc=test'))
      AND list_contains(list_transform(objectClass, lambda c: lower(c)), 'user')
      AND lower(objectCategory) = 'person'
      AND ends_with(lower(mail), '@northvale.test')
      AND (givenName IS NOT NULL OR sn IS NOT NULL)
),
shaped AS (
    SELECT sAMAccountName AS Account,
        coalesce(givenName, '''') AS FirstName, coalesce(sn, '''') AS LastName,
        coalesce(displayName, '''') AS DisplayName, coalesce(title, '''') AS Title,
        coalesce(department, '''') AS Department, coalesce(mail, '''') AS EMail,
        telephoneNumber AS Telephone, userPrincipalName, createTimeStamp, whenCreated, whenChanged,
        physicalDeliveryOfficeName AS Location, distinguishedName AS DistinguishedName,
        lastLogon AS LastLogOn,
        CASE WHEN regexp_full_match(trim(lastLogon), '[0-9]+(\.[0-9]+)?')
                  AND TRY_CAST(trim(lastLogon) AS DECIMAL(38,6)) > 0
                  AND TRY_CAST(regexp_extract(trim(lastLogon), '^[0-9]+') AS HUGEINT) // 10 - 11644473600000000 <= 253402300799999999
             THEN make_timestamp(CAST(TRY_CAST(regexp_extract(trim(lastLogon), '^[0-9]+') AS HUGEINT) // 10 - 11644473600000000 AS BIGINT))
        END AS LastLogOnDate,
        homeDrive AS HomeDir, homeDirectory AS HomeDirectory,
        rtrim(CASE WHEN regexp_matches(distinguishedName, '(?s)^(|.*?[^\\]),')
                   THEN regexp_extract(distinguishedName, '(?s)^(|.*?[^\\]),(.*)$', 2)
                   ELSE distinguishedName END, ' ') AS OrgUnit,
        scriptPath AS ScriptPath, manager AS Manager,
        CASE WHEN regexp_matches(manager, '(?s)^[^=]*=(|.*?[^\\]),')
             THEN regexp_extract(manager, '(?s)^[^=]*=(|.*?[^\\]),', 1)
             WHEN strpos(manager, '=') > 0 THEN substr(manager, strpos(manager, '=') + 1)
        END AS ReportsToCN
    FROM staff
),
users AS (
    SELECT * FROM shaped
    WHERE length(rtrim(Title, ' ')) > 3 AND (LastLogOn IS NOT NULL OR Telephone IS NOT NULL)
)
SELECT p.LoginName, p.EmpNo, u.HomeDir, u.createTimeStamp, u.OrgUnit,
    rtrim(CASE WHEN regexp_matches(u.Manager, '(?s)^(|.*?[^\\]),')
               THEN regexp_extract(u.Manager, '(?s)^(|.*?[^\\]),(.*)$', 2) ELSE u.Manager END, ' ') AS ReportsToOU,
    p.PositionCode, p.PositionDesc, p.JobCode, p.Locn, p.LocnDesc, p.ReportsToPosition, p.ReportsToPositionDesc
FROM position_logins p JOIN users u ON lower(rtrim(p.LoginName, ' ')) = lower(rtrim(u.Account, ' '))
)
UNION ALL
SELECT 'group_membership_edges' AS table_name, count(*) AS n_rows FROM (
WITH RECURSIVE group_rows AS (
    SELECT * FROM dir_entries
    WHERE (lower(distinguishedName) = 'dc=ad,dc=northvale,dc=test'
           OR ends_with(lower(distinguishedName), ',dc=ad,dc=northvale,dc=test'))
      AND list_contains(list_transform(objectClass, lambda c: lower(c)), 'group')
),
groups AS (
    SELECT lower(distinguishedName) AS group_dn, min(distinguishedName) AS dn, min(cn) AS cn
    FROM group_rows GROUP BY 1
),
edges AS (
    SELECT DISTINCT group_dn, lower(m) AS member_dn
    FROM (SELECT lower(distinguishedName) AS group_dn, unnest(member) AS m FROM group_rows)
    WHERE m IS NOT NULL
),
g2g AS (
    SELECT member_dn AS src, group_dn AS dst FROM edges WHERE member_dn IN (SELECT group_dn FROM groups)
),
dist(origin, node, level) AS (
    SELECT src, dst, 1 FROM g2g
    UNION
    SELECT d.origin, e.dst, d.level + 1
    FROM dist d JOIN g2g e ON d.node = e.src
    WHERE d.level < (SELECT count(*) FROM groups)
),
closure AS (SELECT origin, node, min(level) AS level FROM dist GROUP BY origin, node),
users AS (
    SELECT DISTINCT lower(distinguishedName) AS user_dn, sAMAccountName AS account
    FROM dir_entries
    WHERE (lower(distinguishedName) = 'dc=ad,dc=northvale,dc=test'
           OR ends_with(lower(distinguishedName), ',dc=ad,dc=northvale,dc=test'))
      AND list_contains(list_transform(objectClass, lambda c: lower(c)), 'user')
      AND sAMAccountName IS NOT NULL
),
direct AS (
    SELECT DISTINCT u.account, e.group_dn FROM edges e JOIN users u ON e.member_dn = u.user_dn
),
levels AS (
    SELECT account, group_dn, CAST(min(level) AS INTEGER) AS level FROM (
        SELECT account, group_dn, 1 AS level FROM direct
        UNION ALL
        SELECT d.account, c.node, c.level + 1 FROM direct d JOIN closure c ON c.origin = d.group_dn
    ) GROUP BY account, group_dn
)
SELECT e.group_dn, e.member_dn,
    CASE WHEN e.member_dn IN (SELECT group_dn FROM groups) THEN 'group'
         WHEN EXISTS (SELECT 1 FROM dir_entries x WHERE lower(x.distinguishedName) = e.member_dn
                      AND list_contains(list_transform(x.objectClass, lambda c: lower(c)), 'user')
                      AND lower(x.objectCategory) = 'person') THEN 'user'
         WHEN EXISTS (SELECT 1 FROM dir_entries x WHERE lower(x.distinguishedName) = e.member_dn
                      AND lower(x.objectCategory) = 'computer') THEN 'computer'
         WHEN EXISTS (SELECT 1 FROM dir_entries x WHERE lower(x.distinguishedName) = e.member_dn) THEN 'other'
         ELSE 'missing' END AS member_kind
FROM edges e
)
UNION ALL
SELECT 'effective_groups_all' AS table_name, count(*) AS n_rows FROM (
WITH RECURSIVE group_rows AS (
    SELECT * FROM dir_entries
    WHERE (lower(distinguishedName) = 'dc=ad,dc=northvale,dc=test'
           OR ends_with(lower(distinguishedName), ',dc=ad,dc=northvale,dc=test'))
      AND list_contains(list_transform(objectClass, lambda c: lower(c)), 'group')
),
groups AS (
    SELECT lower(distinguishedName) AS group_dn, min(distinguishedName) AS dn, min(cn) AS cn
    FROM group_rows GROUP BY 1
),
edges AS (
    SELECT DISTINCT group_dn, lower(m) AS member_dn
    FROM (SELECT lower(distinguishedName) AS group_dn, unnest(member) AS m FROM group_rows)
    WHERE m IS NOT NULL
),
g2g AS (
    SELECT member_dn AS src, group_dn AS dst FROM edges WHERE member_dn IN (SELECT group_dn FROM groups)
),
dist(origin, node, level) AS (
    SELECT src, dst, 1 FROM g2g
    UNION
    SELECT d.origin, e.dst, d.level + 1
    FROM dist d JOIN g2g e ON d.node = e.src
    WHERE d.level < (SELECT count(*) FROM groups)
),
closure AS (SELECT origin, node, min(level) AS level FROM dist GROUP BY origin, node),
users AS (
    SELECT DISTINCT lower(distinguishedName) AS user_dn, sAMAccountName AS account
    FROM dir_entries
    WHERE (lower(distinguishedName) = 'dc=ad,dc=northvale,dc=test'
           OR ends_with(lower(distinguishedName), ',dc=ad,dc=northvale,dc=test'))
      AND list_contains(list_transform(objectClass, lambda c: lower(c)), 'user')
      AND sAMAccountName IS NOT NULL
),
direct AS (
    SELECT DISTINCT u.account, e.group_dn FROM edges e JOIN users u ON e.member_dn = u.user_dn
),
levels AS (
    SELECT account, group_dn, CAST(min(level) AS INTEGER) AS level FROM (
        SELECT account, group_dn, 1 AS level FROM direct
        UNION ALL
        SELECT d.account, c.node, c.level + 1 FROM direct d JOIN closure c ON c.origin = d.group_dn
    ) GROUP BY account, group_dn
)
SELECT l.account, g.cn, 'LDAP://' || g.dn AS ads_path FROM levels l JOIN groups g USING (group_dn)
)
