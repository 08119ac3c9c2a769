SELECT term, term_key, n, effect FROM ({{final_effects}})
