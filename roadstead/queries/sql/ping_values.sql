-- uses: scoped_gold
-- Every value derived per ping over the whole history.
SELECT * EXCLUDE (scope) FROM scoped_gold WHERE scope IS NULL
