SELECT section_no,
       heading,
       '<tr><th>Юр.лицо</th><th>Абонент</th><th>Договр</th><th>Юр.договор</th>' || more_labels
           || '<th>Дата окончания</th><th>Группа</th><th>E-mail</th></tr>' AS table_header
FROM (VALUES
    (1, 'По Оборудованию', '<th>Оборудование</th>'),
    (2, 'По Договорам', ''),
    (3, 'По Договорам. Доп параметр', ''),
    (4, 'По Подпискам', '<th>Оборудование</th><th>Подписка</th>'),
    (5, 'По Дате окончания БЗ', '<th>Оборудование</th>')
) sections (section_no, heading, more_labels)
