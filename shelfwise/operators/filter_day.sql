-- Sheet rows of the latest day.
SELECT * FROM option_sheet WHERE obs_date = (SELECT max(obs_date) FROM option_sheet)
