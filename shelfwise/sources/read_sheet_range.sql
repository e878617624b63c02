-- Profile rows from row 7 on, cut to 13 cells from the first.
SELECT profile_id, row_no,
       [CASE WHEN len(cells) >= 1 THEN cells[1] END, CASE WHEN len(cells) >= 2 THEN cells[2] END, CASE WHEN len(cells) >= 3 THEN cells[3] END, CASE WHEN len(cells) >= 4 THEN cells[4] END, CASE WHEN len(cells) >= 5 THEN cells[5] END, CASE WHEN len(cells) >= 6 THEN cells[6] END, CASE WHEN len(cells) >= 7 THEN cells[7] END, CASE WHEN len(cells) >= 8 THEN cells[8] END, CASE WHEN len(cells) >= 9 THEN cells[9] END, CASE WHEN len(cells) >= 10 THEN cells[10] END, CASE WHEN len(cells) >= 11 THEN cells[11] END, CASE WHEN len(cells) >= 12 THEN cells[12] END, CASE WHEN len(cells) >= 13 THEN cells[13] END] AS cells
FROM profile_sheet WHERE row_no >= 7
