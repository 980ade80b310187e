-- Staff table: person accounts in the domain with cleaned columns.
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
