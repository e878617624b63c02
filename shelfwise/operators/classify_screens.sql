-- Option-sheet and detail-page flags from substring tests on the raw dump.
SELECT screen_id, contains(xml, '장바구니 담기') AS is_option_sheet, contains(xml, '구매하기') AS is_detail_page
FROM app_screens
