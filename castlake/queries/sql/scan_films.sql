SELECT * FROM films
