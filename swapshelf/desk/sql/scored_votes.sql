SELECT DISTINCT id_users, id_books, rating,
       coalesce(list_position(['Awful', 'Bad', 'Normal', 'Good'], rating) - 1, 4) AS legacy_score,
       list_position(['Awfull', 'Bad', 'Normal', 'Good', 'Perfect'], rating) - 1 AS corrected_score
FROM books_rating
