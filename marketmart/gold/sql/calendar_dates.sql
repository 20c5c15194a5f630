SELECT * FROM all_dates WHERE year BETWEEN 2016 AND 2018
