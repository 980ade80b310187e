-- SQL login names on several servers under different SIDs.
SELECT lower(rtrim(name, ' ')) AS login_name, count(DISTINCT server) AS servers, count(DISTINCT sid) AS sids,
    list_sort(list_distinct(list(server))) AS server_list
FROM server_logins WHERE type = 'S'
GROUP BY 1
HAVING count(DISTINCT server) >= 2 AND count(DISTINCT sid) >= 2
