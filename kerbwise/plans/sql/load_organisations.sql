WITH {{_register}}
SELECT * FROM register
