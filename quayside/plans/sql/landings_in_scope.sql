SELECT * FROM fangstdata WHERE file_year BETWEEN 2020 AND 2025
