-- DNs on several rows: identical rows, or rows differing outside the member list.
SELECT lower(distinguishedName) AS dn, count(*) AS n_rows,
    count(DISTINCT struct_pack(distinguishedName, cn, sAMAccountName, givenName, sn, displayName, title, department,
        mail, telephoneNumber, userPrincipalName, employeeID, createTimeStamp, whenCreated, whenChanged,
        physicalDeliveryOfficeName, lastLogon, homeDrive, homeDirectory, scriptPath, manager, objectClass,
        objectCategory, member, userAccountControl)) = 1 AS identical,
    count(DISTINCT struct_pack(distinguishedName, cn, sAMAccountName, givenName, sn, displayName, title, department,
        mail, telephoneNumber, userPrincipalName, employeeID, createTimeStamp, whenCreated, whenChanged,
        physicalDeliveryOfficeName, lastLogon, homeDrive, homeDirectory, scriptPath, manager, objectClass,
        objectCategory, userAccountControl)) > 1 AS differs_outside_member
FROM dir_entries
GROUP BY 1
HAVING count(*) >= 2
