"""One paragraph of sound prose, made up for the tests, in each script that has a fertility band."""

PARAGRAPHS = [
    (
        "latin",
        "Biblioteka miejska otwiera się codziennie o ósmej rano. Uczniowie przychodzą tam po lekcjach, żeby czytać "
        "książki i odrabiać zadania. Zimą przy oknie siedzą starsi ludzie, którzy rozmawiają o pogodzie.",
    ),
    (
        "latin",
        "Thư viện thành phố mở cửa lúc tám giờ mỗi sáng. Học sinh đến đó sau giờ học để đọc sách và làm bài tập. "
        "Vào mùa đông, những người lớn tuổi ngồi bên cửa sổ và trò chuyện về thời tiết.",
    ),
    (
        "cyrillic",
        "Городская библиотека открывается каждый день в восемь утра. Школьники приходят туда после уроков, чтобы "
        "читать книги и делать домашние задания. Зимой у окна сидят пожилые люди и говорят о погоде.",
    ),
    (
        "greek",
        "Η δημοτική βιβλιοθήκη ανοίγει κάθε μέρα στις οκτώ το πρωί. Οι μαθητές έρχονται μετά το σχολείο για να "
        "διαβάσουν βιβλία. Τον χειμώνα οι ηλικιωμένοι κάθονται δίπλα στο παράθυρο και μιλούν για τον καιρό.",
    ),
    (
        "hebrew",
        "הספרייה העירונית נפתחת בכל יום בשמונה בבוקר. התלמידים מגיעים לשם אחרי הלימודים כדי לקרוא ספרים ולהכין "
        "שיעורי בית. בחורף יושבים ליד החלון אנשים מבוגרים ומדברים על מזג האוויר.",
    ),
    (
        "arabic",
        "تفتح مكتبة المدينة أبوابها كل يوم في الساعة الثامنة صباحا. يأتي الطلاب إليها بعد المدرسة لقراءة الكتب "
        "وكتابة واجباتهم. وفي الشتاء يجلس كبار السن قرب النافذة ويتحدثون عن الطقس.",
    ),
    (
        "thai",
        "ห้องสมุดประจำเมือง เปิดทุกวัน เวลาแปดโมงเช้า นักเรียนมาที่นี่หลังเลิกเรียน เพื่ออ่านหนังสือ และทำการบ้าน "
        "ในฤดูหนาว ผู้สูงอายุจะนั่งริมหน้าต่าง ดื่มชาร้อน และพูดคุยกันเรื่องอากาศ จนถึงเวลาเย็น",
    ),
    (
        "cjk",
        "市图书馆每天早上八点开门。\n学生们放学以后来到这里。\n他们一起看书，做作业。\n冬天，老人坐在窗边。\n"
        "大家一边喝茶，一边谈论天气。\n二楼有很多历史方面的资料。\n周末常常举办免费的讲座。\n"
        "门口的花园也很漂亮。\n孩子们喜欢在树下玩耍。\n到了晚上，街道渐渐安静下来。",
    ),
    (
        "cjk",
        "市立図書館は毎朝八時に開きます。\n生徒たちは放課後にやって来ます。\n本を読んだり宿題をしたりします。\n"
        "冬にはお年寄りが窓際に座ります。\nお茶を飲みながら天気の話をします。\n二階には歴史の資料があります。\n"
        "週末には無料の講演会も開かれます。\n入口の庭もきれいです。\n子どもたちは木の下で遊びます。\n夜は静かです。",
    ),
    (
        "hangul",
        "시립 도서관은 매일 아침 여덟 시에 문을 엽니다. 학생들은 수업이 끝난 뒤에 와서 책을 읽고 숙제를 합니다. "
        "겨울에는 어르신들이 창가에 앉아 날씨 이야기를 나눕니다.",
    ),
    (
        "indic",
        "शहर का पुस्तकालय हर दिन सुबह आठ बजे खुलता है। विद्यार्थी स्कूल के बाद वहाँ किताबें पढ़ने आते हैं। "
        "सर्दियों में बुज़ुर्ग लोग खिड़की के पास बैठकर मौसम के बारे में बातें करते हैं।",
    ),
    (
        "other",
        "ქალაქის ბიბლიოთეკა ყოველდღე დილის რვა საათზე იხსნება. მოსწავლეები გაკვეთილების შემდეგ მოდიან და წიგნებს "
        "კითხულობენ. ზამთარში მოხუცები ფანჯარასთან სხედან და ამინდზე საუბრობენ.",
    ),
]
