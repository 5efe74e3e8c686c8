-- The submissions with their real environment; doc is the document if that is well-formed.
SELECT * REPLACE (if(environment IN ('test', 'stm', 'utv'), environment, 'prod') AS environment),
       CASE WHEN json_valid(document) THEN document END AS doc
FROM submissions
