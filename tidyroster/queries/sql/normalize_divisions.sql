-- uses: tidied_divisions, prune_divisions
SELECT * FROM tidied_divisions SEMI JOIN prune_divisions USING (id)
