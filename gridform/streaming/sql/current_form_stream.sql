SELECT * EXCLUDE (form_rank) FROM current_form
