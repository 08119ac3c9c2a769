list_filter(
    list_distinct(list_transform(
        string_split(
            translate(genres, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '|'
        ),
        lambda piece: trim(piece, ' ')
    )),
    lambda piece: piece <> ''
)
