-- Rows published in the seven days before 2024-06-03.
SELECT * FROM vacancies WHERE dt BETWEEN DATE '2024-05-27' AND DATE '2024-06-02'
